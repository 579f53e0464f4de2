import hashlib
from collections import defaultdict

from reelmetrics.llm import exact


def _expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(doc)
    return sorted((doc, max(groups[text or ""]), len(groups[text or ""]), hashlib.sha256((text or "").encode()).hexdigest()) for doc, text in rows)


def _check(table, rows):
    found = exact.report_copies(table).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == _expected(rows)
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len({r["text_sha256"] for r in kept}) == len({t or "" for _, t in rows})
    assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_one_row_of_each_text_stays(spark, documents):
    rows = [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (6, "a "), (7, "x" * 90 + "1"), (8, "x" * 90 + "2"), (9, "z"), (9, "z")]
    table = documents(*rows)
    _check(table, rows)
    kept = exact.drop_copies(table)
    assert kept.columns == table.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect() if r["doc_id"] > 2) == [
        (3, "A"), (5, ""), (6, "a "), (7, "x" * 90 + "1"), (8, "x" * 90 + "2"), (9, "z")]
    assert exact.report_copies(table.limit(0)).count() == 0


def test_a_text_that_most_rows_share_is_spread_out(spark, documents, monkeypatch):
    monkeypatch.setattr(exact, "HOT_ROWS", 10)
    rows = [(i, "same" if i % 3 else f"own {i}") for i in range(300)]
    table = documents(*rows)
    assert exact._hot_hashes(table, table.text).count() == 1
    _check(table, rows)
    plan = exact.report_copies(table)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(start" not in plan
