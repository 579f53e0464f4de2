"""Near-duplicate groups by SimHash, searched through tables of distances to pivots.

1. A fingerprint has one bit per position that is set in more than half of a text's shingle hashes.
2. Only distinct fingerprints are compared.  64 bits are cut into five blocks; two fingerprints
   that differ in at most three bits agree in two whole blocks at least, so each one is filed
   under its ten pairs of blocks.  A file that many share is cut into tiles for several tasks.
3. Inside a file, a table holds the Hamming distance of every fingerprint to many fixed pivots.
   By the triangle inequality two fingerprints can't be closer than their largest difference in
   any column.  Sorting by one column bounds the comparisons, the others discard pairs, and the
   survivors are verified.
4. A task reports links that join its groups, never all pairs, and the groups then grow
   together across files.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.operators.components import connected_components
from reelmetrics.session import reliable_checkpoint, stored

_BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
PIVOTS = np.random.default_rng(3).integers(0, 2**64, 16, np.uint64, endpoint=False)
_SET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_HASHES_AT_ONCE = 1 << 20
#: A file with more fingerprints is compared in tiles of about this many.
TILE = 20_000


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles; zero if it has no words."""
    found = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    count = max(1, len(found) - words + 1)
    starts, ends = starts[:count].tolist(), (ends[-count:] - 1).tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for first in range(0, count, _HASHES_AT_ONCE):
        last = min(count, first + _HASHES_AT_ONCE)
        hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts[first:last], ends[first:last])), np.uint64, last - first)
        for i, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            ones[8 * i:8 * i + 8] += np.bincount(column, minlength=256) @ _SET_BITS
    return int(sum(1 << i for i in np.flatnonzero(2 * ones > count).tolist()))


def _fingerprints(words: int):
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of


def link_files(files: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of one file within ``bits`` bits, directly or through others."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int16)
    order = np.lexsort((table[:, 0], files))
    files, prints, table = files[order], prints[order], table[order]
    group = np.arange(len(prints))
    links = []
    active = np.arange(len(prints))
    for lag in range(1, len(prints)):
        active = active[active + lag < len(prints)]
        near = active + lag
        # Sorted by the first pivot's column: once a neighbour is too far, all later ones are.
        active = active[(files[active] == files[near]) & (table[near, 0] - table[active, 0] <= bits)]
        if not len(active):
            break
        left = active[group[active] != group[active + lag]]
        for column in range(1, len(PIVOTS)):
            if len(left) < 64:
                break
            left = left[np.abs(table[left, column] - table[left + lag, column]) <= bits]
        left = left[np.bitwise_count(prints[left] ^ prints[left + lag]) <= bits]
        if len(left):
            links.append((left, left + lag))
            # Labels only spread within true groups; a pair that shares one needs no further link.
            while True:
                low = np.minimum(group[left], group[left + lag])
                changed = group.copy()
                np.minimum.at(changed, left, low)
                np.minimum.at(changed, left + lag, low)
                changed = np.minimum(changed, changed[changed])
                if (changed == group).all():
                    break
                group = changed
    if not links:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    a, b = map(np.concatenate, zip(*links))
    return prints[a], prints[b]


def _link(bits: int):
    def run(batches):
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch])
            # The last file may go on in the next batch.
            ends = batch.file.to_numpy() == batch.file.iloc[-1] if len(batch) else np.empty(0, bool)
            rest, whole = batch[ends], batch[~ends]
            yield linked(whole)
        if rest is not None:
            yield linked(rest)

    def linked(rows):
        a, b = link_files(rows.file.to_numpy(), rows.print.to_numpy().view(np.uint64), bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return run


def tiled(filed: DataFrame, most: int) -> DataFrame:
    """``file`` and ``print``, with every file of more than ``most`` fingerprints cut into tiles that are files of their own.

    Such a file is dealt into parts of half that size by a hash.  Each two parts are a tile, so any
    two fingerprints of the file still meet, and no task compares more than a tile at once.
    """
    large = stored(
        filed.groupBy("file").count().where(F.col("count") > most)
        .select(F.col("file").alias("large"), F.ceil(F.col("count") * 2 / most).cast("int").alias("parts")), "large-files")
    part, other = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"), F.col("other")
    tiles = (
        filed.join(large, filed["file"] == large["large"])
        .select("file", "print", "parts", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .where("part != other")
        # Below zero, so that no tile is taken for a whole file.
        .select((-1 - F.shiftrightunsigned(F.xxhash64("file", F.least("part", other), F.greatest("part", other)), 1)).alias("file"), "print")
    )
    return filed.join(large, filed["file"] == large["large"], "left_anti").unionAll(tiles)


def near_duplicates(documents: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed 64-bit value) and ``component_id`` of every document.

    Fingerprints that differ in at most ``bits`` (0 to 3) bits are linked, and documents linked
    through any number of others share a component, named by its smallest ``doc_id``.  Texts are
    split at ASCII white space and compared with A-Z lower-cased; one with fewer than ``words``
    words is a single shingle, and one without words (null too) has fingerprint zero.  Repeated
    rows are copies like any other.  An empty table gives no rows.
    """
    return _components(documents.select("doc_id", "text"), words, bits).select("doc_id", "fingerprint", "component_id")


def _components(documents: DataFrame, words: int, bits: int, *carried) -> DataFrame:
    """What ``near_duplicates`` returns, the columns ``carried``, and ``component``, which tells components apart
    even if documents share a ``doc_id``."""
    if not 0 <= bits <= 3:
        raise ValueError("the search finds all links only up to 3 bits")
    prints = reliable_checkpoint(documents.select("doc_id", _fingerprints(words)("text").alias("fingerprint"), *carried))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    def block(i: int):
        at, size = _BLOCKS[i]
        return F.shiftrightunsigned("fingerprint", at).bitwiseAND((1 << size) - 1)

    files = [
        F.lit(n << 26).bitwiseOR(F.shiftleft(block(i), 13)).bitwiseOR(block(j))
        for n, (i, j) in enumerate(combinations(range(len(_BLOCKS)), 2))
    ]
    filed = distinct.select(F.explode(F.array(*files)).alias("file"), F.col("fingerprint").alias("print"))
    links = (
        tiled(filed, TILE).repartition("file").sortWithinPartitions("file")
        .mapInPandas(_link(bits), "a long, b long")
    )
    members = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = (
        distinct.join(members, "fingerprint", "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint")


def report_near_duplicates(documents: DataFrame) -> DataFrame:
    """Every document with its fingerprint as 16 hex digits and the component it belongs to."""
    return near_duplicates(documents).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """The documents with exactly one row left of each component, one with its smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so unrelated texts that share an id don't go together.
    """
    rows = _components(documents, words, bits, F.xxhash64("text").alias("text_hash"))
    row = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    groups = rows.groupBy("component").agg(F.min(row).alias("first"), F.count("*").alias("size")).where("size > 1")
    copies = stored(
        rows.join(groups, "component")
        .groupBy(F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash"), (row == F.col("first")).alias("stays"))
        .agg(F.count("*").alias("size")).where("not stays or size > 1"), "near-copies")
    same = documents["doc_id"].eqNullSafe(copies["copy_id"]) & (F.xxhash64(documents["text"]) == copies["copy_hash"])
    kept = documents.join(copies, same, "left_anti")
    if copies.where("stays").isEmpty():
        return kept
    # Rows that repeat both the id and the text of the one to keep.
    return kept.unionAll(documents.join(copies.where("stays"), same, "left_semi").dropDuplicates(["doc_id", "text"]))
