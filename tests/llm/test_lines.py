import random
from collections import defaultdict

from reelmetrics.llm import lines
from reelmetrics.llm.lines import CuckooFilter, LineIndex

LONG = "This line is long enough to count as a repeated one"


def _expected(rows, min_docs):
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc)
    drop = lambda doc, line: len(holders[key(line)]) >= min_docs and doc != max(holders[key(line)])
    found = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if not drop(doc, line)]
        found.append((doc, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(found)


def _found(table):
    return sorted(tuple(r) for r in table.collect())


def test_repeated_lines_stay_in_one_document_and_deletion_takes_everything_back(spark, documents, scratch):
    first = [(1, f"{LONG}\nshort"), (2, f"  {LONG.upper()}\t\n{LONG}"), (3, f"x\n{LONG}\n"), (4, None), (5, ""), (6, "é" * 40), (7, "é" * 39)]
    second = [(8, f"{LONG}\n{'é' * 40}"), (9, f"{'é' * 40}\n{'é' * 39}"), (10, "é" * 39), (11, "é" * 39)]
    index = LineIndex(spark, f"{scratch}/index", min_docs=3, shards=4)
    index.insert(documents(*first))
    before = _found(index.dedupe(documents(*first)))
    assert before == _expected(first, 3)
    index.insert(documents(*second))
    assert _found(index.dedupe(documents(*first, *second))) == _expected(first + second, 3)
    index.delete(documents(*second))
    assert _found(index.dedupe(documents(*first))) == before


def test_repeated_rows_are_one_document_and_empty_tables_work(spark, documents, scratch):
    rows = [(1, LONG), (1, LONG), (2, LONG)]
    index = LineIndex(spark, f"{scratch}/index", min_docs=3)
    index.insert(documents(*rows))
    assert _found(index.dedupe(documents(*rows))) == _expected(rows, 3)
    empty = LineIndex(spark, f"{scratch}/empty")
    empty.insert(documents((1, "")).limit(0))
    assert _found(empty.dedupe(documents((1, LONG)))) == [(1, LONG, 1, 0)]
    assert _found(empty.dedupe(documents((1, "")).limit(0))) == []


def test_filter_never_forgets_a_key_it_holds():
    keys = [random.Random(i).randbytes(16) for i in range(3000)]
    found = CuckooFilter.sized_for(2000)
    assert all(found.add(k) for k in keys[:2000])
    for key in keys[:1000]:
        found.remove(key)
    assert all(k in found for k in keys[1000:2000])
    assert sum(k in found for k in keys[:1000] + keys[2000:]) < 20


def test_an_index_can_be_opened_again(spark, documents, scratch):
    parts = [documents(*((i, f"{LONG}\nown {i}") for i in ids)) for ids in ((1, 2, 3), (4, 5), (6,))]
    whole, folders = LineIndex(spark, f"{scratch}/whole"), f"{scratch}/reopened"
    everything = parts[0].union(parts[1]).union(parts[2])
    for change, part in (("insert", parts[0]), ("insert", parts[1]), ("insert", parts[2]), ("delete", parts[2])):
        getattr(whole, change)(part)
        getattr(LineIndex(spark, folders), change)(part)
        assert _found(LineIndex(spark, folders).dedupe(everything)) == _found(whole.dedupe(everything))
    assert sum(r["n_dropped"] for r in whole.dedupe(everything).collect()) == 5


def test_keys_are_sent_to_filters_that_are_too_large_to_send(spark, documents, scratch, monkeypatch):
    monkeypatch.setattr(lines, "KEYS_PER_SHARD", 2)
    rows = [(i, "\n".join(f"{LONG} {n}" for n in range(i % 7, 30))) for i in range(20)] + [(None, LONG), (99, f"{LONG} 3\nown")]
    index = LineIndex(spark, f"{scratch}/index", min_docs=3, shards=2)
    index.insert(documents(*rows[:9]))
    index.insert(documents(*rows[9:]))
    assert index._read("filters", 2).first()["shards"] == 16
    sent = _found(index.dedupe(documents(*rows[:-2], rows[-1])))
    monkeypatch.setattr(lines, "LARGEST_FILTERS", 0)
    asked = index._repeated_keys(documents(*rows))
    assert asked.count() < sum((t or "").count("\n") + 1 for _, t in rows)
    assert _found(index.dedupe(documents(*rows[:-2], rows[-1]))) == sent == _expected(rows[:-2] + rows[-1:], 3)
