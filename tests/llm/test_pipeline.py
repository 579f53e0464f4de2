import pytest

import corpus_pipeline
from reelmetrics.llm.queries import read


def test_each_stage_keeps_whole_documents_and_the_last_gives_tokens(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = read(spark, folder, "documents")
    columns, before = documents.columns, documents.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, folder)
        assert documents.columns == columns, name
    tokens = corpus_pipeline.run(spark, folder)
    assert 0.5 * before < tokens.count() <= before
    assert tokens.columns == ["doc_id", "ids", "n_tokens", "decoded"]


def test_odd_tables_and_missing_labels(spark, documents, scratch):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (2, text), (3, text + " more"), (4, None), (5, ""), (6, "quoted " + " ".join(f"item{i}" for i in range(12))), (7, "alone"), (7, "alone")]
    tables = {
        "documents": documents(*rows),
        "labels": spark.createDataFrame([], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([("a", " ".join(f"item{i}" for i in range(12))), ("b", None), (None, "")], "item_id string, text string"),
    }
    for empty in (False, True):
        folder = f"{scratch}/{empty}"
        for name, table in tables.items():
            (table.limit(0) if empty else table).write.parquet(f"{folder}/{name}.parquet")
        found = sorted(r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect())
        assert len(found) == (0 if empty else 3)
        assert empty or (found[0] in (1, 2, 3) and found[1] in (4, 5) and found[2] == 7)


def test_a_run_that_stopped_goes_on(spark, data_root, scratch, monkeypatch):
    folder, runs = f"{data_root}/sf0.001", []
    counted = [(name, lambda *a, n=name, f=stage: runs.append(n) or f(*a)) for name, stage in corpus_pipeline.STAGES[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*counted, ("failing", lambda *a: 1 / 0), ("last", lambda spark, documents, folder: documents)])
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, folder, f"{scratch}/work")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*counted, ("last", lambda spark, documents, folder: documents)])
    assert corpus_pipeline.run(spark, folder, f"{scratch}/work").count() > 0
    assert runs == ["toxicity", "exact_dedup"]
