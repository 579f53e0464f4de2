from pyspark.sql import functions as F

from reelmetrics.llm import toxicity
from reelmetrics.llm.queries import held_out, read, toxicity_model


def test_held_out_documents_are_judged_right(spark, data_root):
    documents, labels = (read(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels"))
    model = toxicity_model(documents, labels)
    assert 0 < (model.weights != 0).sum() < 5000
    found = toxicity.score_toxicity(documents, model).join(labels.where(held_out(4, 2)), "doc_id")
    rates = {r["toxic"]: r["rate"] for r in found.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] >= 0.8 and rates[0] <= 0.01


def test_odd_rows(spark, documents):
    rows = [(i, "you utter fool go away" if i % 2 else "have a very nice day") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(7, 1), (None, 1), (300, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(documents(*rows), labels)
    table = documents((1, "a FOOL"), (2, None), (3, ""), (4, "nice day"), (5, "fool " * 5000), (5, "fool " * 5000))
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(table, model).collect()}
    assert [found[i]["predicted"] for i in (1, 4, 5)] == [1, 0, 1]
    assert found[2]["score"] == found[3]["score"] and 0 <= found[2]["score"] <= 1
    kept = toxicity.drop_toxic(table, model, 0.6)
    assert kept.columns == table.columns and 4 in {r["doc_id"] for r in kept.collect()}
    assert toxicity.score_toxicity(table.limit(0), model).count() == 0
    untrained = toxicity.learn_toxicity(documents(*rows), labels.limit(0))
    assert toxicity.score_toxicity(table, untrained).first()["score"] < 1e-9
    assert toxicity.drop_toxic(table, untrained).count() == table.count()
