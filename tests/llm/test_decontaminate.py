import re
from collections import defaultdict

from reelmetrics.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(rows, items, size):
    windows = defaultdict(set)
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - size + 1)) if words else ():
            windows[tuple(words[i:i + size])].add(item)
    found = []
    for doc, text in rows:
        words, hit, ids = _words(text), set(), set()
        for window, of in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= of
        found.append((doc, len(words), len(hit), sorted(str(i) for i in ids if i is not None)))
    return sorted(found)


def test_matches_equal_a_plain_search(spark, documents):
    items = [(1, "one two three four five six"), (2, "Three four, five!"), (10, "é"), (11, "b b b b b"), (12, None), (13, "..."), (None, "q r s"),
             (1, "one two three four five six")]
    rows = [(1, "zero ONE two three four five six seven"), (2, "one two three"), (3, "two-three-four x two three"), (4, None), (5, ""), (6, "É é"),
            (7, "b " * 50), (8, "three four"), (9, "five x q r s"), (9, "five x q r s"), (10, "one two"), (11, "three four five")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.search_documents(documents(*rows), benchmark, 4)
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found.collect()) == _expected(rows, items, 4)
    longest = {r["doc_id"]: (r["longest"], r["longest_at"]) for r in found.collect()}
    assert longest[1] == (6, 1) and longest[2] == (0, -1) and longest[7][0] == 5
    # A benchmark searched in parts gives the same.
    in_parts = decontaminate.search_documents(documents(*rows), benchmark, 4, part_bytes=30)
    assert in_parts.columns == found.columns and sorted(map(str, in_parts.collect())) == sorted(map(str, found.collect()))
    in_parts = decontaminate.drop_contaminated(documents(*rows), benchmark, 4, part_bytes=30)
    clean = decontaminate.drop_contaminated(documents(*rows), benchmark, 4)
    assert sorted(map(str, in_parts.collect())) == sorted(map(str, clean.collect()))
    assert clean.columns == documents(*rows).columns
    assert {r["doc_id"] for r in clean.collect()} == {d for d, _, hit, _ in _expected(rows, items, 4) if not hit}


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontaminate.search_documents(documents((1, "a b")).limit(0), benchmark).count() == 0
    assert decontaminate.search_documents(documents((1, "a b")), benchmark.limit(0)).first()["n_hit"] == 0
