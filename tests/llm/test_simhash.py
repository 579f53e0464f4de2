import numpy as np
import xxhash
from pyspark.sql import functions as F

from reelmetrics.llm import simhash


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition_and_sparks_hash(spark):
    for text in (None, "", "  ", "One", "one two", "A b\tc d\ne É f" * 9, "x " * 5000):
        assert simhash.fingerprint(text, 3) == _plain_fingerprint(text)
    assert spark.range(1).select(F.xxhash64(F.lit("é b c"))).first()[0] % 2**64 == xxhash.xxh64_intdigest("é b c", 42)


def test_links_connect_exactly_the_close_fingerprints():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 2**63, 40, np.uint64)
    # Chains of small changes, so many members are only reachable through others.
    for _ in range(8):
        prints = np.unique(np.concatenate((prints, prints[-60:] ^ (np.uint64(1) << rng.integers(0, 64, len(prints[-60:]), np.uint64)))))
    a, b = simhash.link_files(np.zeros(len(prints), np.int64), prints, 3)
    assert (np.bitwise_count(a ^ b) <= 3).all()

    def components(pairs):
        parent = {int(p): int(p) for p in prints}
        def top(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for x, y in pairs:
            parent[max(top(x), top(y))] = min(top(x), top(y))
        return {p: top(p) for p in parent}

    close = [(int(x), int(y)) for i, x in enumerate(prints) for y in prints[i + 1:] if (x ^ y).bit_count() <= 3]
    assert components(zip(a.tolist(), b.tolist())) == components(close)


def test_a_dense_file_is_shared_by_many_tasks_and_loses_no_pair(spark):
    filed = spark.range(1000).selectExpr("if(id < 900, 7, id) as file", "id as print")
    tiles = {}
    for row in simhash.tiled(filed, 100).collect():
        tiles.setdefault(row["file"], set()).add(row["print"])
    assert {f: p for f, p in tiles.items() if f >= 0} == {i: {i} for i in range(900, 1000)}
    dense = [p for f, p in tiles.items() if f < 0]
    assert len(dense) == 18 * 17 / 2 and max(map(len, dense)) < 200
    assert len({(a, b) for tile in dense for a in tile for b in tile}) == 900 * 900


def test_tiles_give_the_same_components(spark, documents, monkeypatch):
    words = [f"w{i}" for i in range(300)]
    table = documents(*((i, " ".join(words[:i] + ["new"] + words[i:])) for i in range(120)))
    whole = sorted(map(tuple, simhash.near_duplicates(table).collect()))
    monkeypatch.setattr(simhash, "TILE", 6)
    assert sorted(map(tuple, simhash.near_duplicates(table).collect())) == whole


def test_components_match_a_brute_force_search(spark, documents):
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[:i % 9] + ["new"] * (i % 3) + words[i % 9:])) for i in range(60)]
    rows += [(100, "quite another text about other things"), (101, None), (102, ""), (103, "a"), (103, "a"), (104, "A")]
    table = documents(*rows)
    prints = [_plain_fingerprint(t) for _, t in rows]
    parent = list(range(len(rows)))
    for _ in rows:
        for i, x in enumerate(prints):
            parent[i] = min(parent[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= 3)
    found = sorted(tuple(r) for r in simhash.report_near_duplicates(table).collect())
    assert found == sorted((rows[i][0], f"{prints[i]:016x}", rows[parent[i]][0]) for i in range(len(rows)))
    kept = simhash.keep_one_of_each(table)
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == {c for _, _, c in found}
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_rows_that_share_an_id_are_kept_or_dropped_by_their_text(spark, documents):
    one, other = "the first text about one thing", "quite another text about other things"
    rows = [(1, one), (2, one.upper()), (2, other), (3, "A b"), (3, "a b"), (3, "a b"), (4, "c"), (4, "c"), (None, "d"), (None, "D"), (None, one), (5, None)]
    kept = sorted(((r["doc_id"], (r["text"] or "").lower()) for r in simhash.keep_one_of_each(documents(*rows)).collect()), key=str)
    assert kept == sorted([(1, one), (2, other), (3, "a b"), (4, "c"), (None, "d"), (5, "")], key=str)
