import random
import re
from collections import Counter, defaultdict

from reelmetrics.llm.phrases import count_phrases, find_collocations


def _expected(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        kept = []
        for phrase, a in own.items():
            if len(phrase) < 2 or a < least:
                continue
            inside = lambda longer: any(longer[i:i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            if any(n >= a and len(longer) > len(phrase) and inside(longer) for longer, n in own.items() if n >= least):
                continue
            score, _, l, r = min((1000 * a * totals[lang] // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                 for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(found)


def _rows(seed, count):
    """Texts of few distinct words, made up for the test."""
    pick = random.Random(seed)
    vocabulary = ["New", "york", "City", "été", "a", "b", "the", "of", "\x01x", "ÉTÉ", "🙂"]
    phrases = ["new york city", "the end of the", "a\tb", "b  a b", "of été", "x.y"]
    texts = [pick.choice([" ", "\t ", " "]).join(pick.choice(vocabulary + phrases * 2) + pick.choice(["", "", "", ",", "\n", "!"]) for _ in range(pick.randint(0, 50)))
             for _ in range(count)]
    return [(pick.choice(["en", "de", None]), t) for t in texts]


def test_equals_counting_all_phrases(spark, documents):
    rows = [*_rows(1, 200), ("en", None), ("und", "new york city"), ("en", ""), ("en", "... ,"), ("fr", "one two"), *_rows(1, 1) * 3]
    table = documents(*((i, text, lang) for i, (lang, text) in enumerate(rows)))
    for longest, least, top in ((5, 20, 2000), (3, 5, 10)):
        assert sorted(map(tuple, find_collocations(table, longest, least, top).collect())) == _expected(rows, longest, least, top)


def test_a_long_text_is_counted_whole(spark, documents):
    text = "new york city and more, " * 300_000
    found = find_collocations(documents((1, text, "en"))).collect()
    assert [tuple(r) for r in found] == [("en", 1, "new york city and more", 300_000, 300_000, 300_000, 1_500_000, 5000)]
    assert find_collocations(documents((1, text, "en")).limit(0)).collect() == []


def test_crowded_beginnings_are_divided_further(spark):
    pick = random.Random(4)
    rows = {("en", " ".join(pick.choice("ab") for _ in range(pick.randint(1, 5)))): i + 1 for i in range(60)}
    counts = Counter()
    for (lang, suffix), n in rows.items():
        words = suffix.split()
        for size in range(1, len(words) + 1):
            counts[lang, " ".join(words[:size])] += n
    table = spark.createDataFrame([(*k, n) for k, n in rows.items()], "lang string, suffix string, n long")
    for group in (3, 10**6):
        assert {(r.lang, r.phrase): r.n for r in count_phrases(table, 5, group).collect()} == counts
