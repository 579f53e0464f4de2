import random

import pyarrow as pa

from reelmetrics.llm import words
from reelmetrics.llm.repeats import SPACE, drop_repeats


def _expected(rows, window):
    """Every window of every text, looked up in a plain dictionary."""
    first = {}
    split = [(-(2**63) if doc is None else doc, (text or "").encode().split()) for doc, text in rows]
    for doc, own in split:
        for i in range(len(own) - window + 1):
            run = tuple(own[i:i + window])
            first[run] = min(doc, first.get(run, doc))
    found = []
    for (doc, _), (key, own) in zip(rows, split):
        gone = {i + j for i in range(len(own) - window + 1) if first[tuple(own[i:i + window])] < key for j in range(window)}
        left = b" ".join(w for i, w in enumerate(own) if i not in gone).decode()
        found.append((doc, left, len(own), len(gone)))
    return sorted(found, key=str)


def _rows(seed):
    """Texts of few distinct words, made up for the test, that share passages of many lengths."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "x y", "a"]
    passages = [[pick.choice(vocabulary) for _ in range(pick.randint(4, 40))] for _ in range(12)]
    rows = []
    for doc in range(60):
        own = []
        for _ in range(pick.randint(0, 6)):
            own += pick.choice(passages) if pick.random() < 0.6 else [pick.choice(vocabulary) for _ in range(pick.randint(1, 30))]
        rows.append((doc * 7 % 61, pick.choice([" ", "\n", " \t "]).join(own)))
    copy = rows[20]
    same = " ".join(["same"] * 40)
    return [*rows, copy, (copy[0], rows[30][1]), (None, rows[5][1]), (None, None), (200, None), (201, ""), (202, " \n"),
            (203, same), (204, f"a {same}"), (205, "short"), (206, rows[6][1] + " end")]


def test_equals_a_lookup_of_every_window(spark, documents):
    for seed in range(3):
        rows = _rows(seed)
        for window in (5, 13):
            found = sorted(map(tuple, drop_repeats(documents(*rows), window).collect()), key=str)
            assert found == _expected(rows, window)


def test_an_empty_table_gives_no_rows(spark, documents):
    assert drop_repeats(documents((1, "x")).limit(0)).collect() == []


def test_parts_of_long_texts_hold_all_words_once():
    pick = random.Random(5)
    texts = ["", None, "one", " ".join("x" * pick.randint(1, 9) for _ in range(3000)), "a b", "y" * 5000, " " * 700 + "end", "last"]
    for size in (64, 300, 1 << 20):
        found = {}
        for block in words.blocks(pa.array(texts), SPACE, 12, size):
            for i in range(block.own):
                key = int(block.text[i]), int(block.number[i])
                assert key not in found
                run = [block.data[a:b].tobytes() for a, b in zip(block.starts[i:i + 13], block.ends[i:i + 13])]
                found[key] = [w for w, t in zip(run, block.text[i:i + 13]) if t == key[0]]
        expected = {(t, i): own[i:i + 13] for t, text in enumerate(texts) for own in [(text or "").encode().split()] for i in range(len(own))}
        assert found == expected


def test_a_long_text_is_searched_in_parts(spark, documents):
    pick = random.Random(6)
    long = " ".join(str(pick.randrange(10**6)) for _ in range(900_000))
    passage = " ".join(long.split()[600_000:600_050])
    found = {r.doc_id: r for r in drop_repeats(documents((1, long), (2, f"before {passage} after"), (3, long))).collect()}
    assert (found[1].n_words, found[1].n_removed, found[1].text) == (900_000, 0, long)
    assert (found[2].text, found[2].n_removed) == ("before after", 50)
    assert (found[3].text, found[3].n_removed) == ("", 900_000)
