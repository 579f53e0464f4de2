import random
import re
import zlib
from collections import Counter

from reelmetrics.llm.spelling import count_words, group_variants, report_variants


def _near(a, b):
    """Whether one edit turns a into b, by trying all of them."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        rows.append((word, form, root, counts[word], len(near[word]), counts[form] if form else None))
    return sorted(rows, key=str)


def test_equals_trying_every_pair(spark):
    pick = random.Random(2)
    words = {"".join(pick.choice("abé") for _ in range(pick.randint(5, 8))) for _ in range(700)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "x" * 300, "x" * 299, "zebra"}
    counts = {w: pick.choice([3, 4, 6, 9, 13, 30, 80]) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    for block in (7, 1000):
        assert sorted(map(tuple, group_variants(table, block=block).collect()), key=str) == _expected(counts)


def test_long_chains_end_at_their_root(spark):
    counts = {"a" * i: 3 * 2**(i - 5) for i in range(5, 25)}
    found = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.root for r in found} == {"a" * 24}
    assert group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_whole_report_on_documents(spark, documents):
    pick = random.Random(3)
    vocabulary = ["Überfluß", "garden", "gardens", "×÷àÿ", "Window", "windows", "naïve", "cat", "ĀĀĀĀĀ", "straße", "İstanbul"]
    rows = [(i, " ".join(pick.choice(vocabulary) for _ in range(60)) + ".,x1y") for i in range(150)]
    rows += [(None, "garden " * 5), (7, None), (8, ""), (9, "garden\n" * 200_000), rows[3]]
    counts = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            mark = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            counts[run if mark % 97 else run[:mark % len(run)] + run[mark % len(run) + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert sorted(map(tuple, report_variants(documents(*rows)).collect()), key=str) == _expected(counts)
    assert count_words(documents(*rows), min_count=10**9).collect() == []
