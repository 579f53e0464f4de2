"""Phrases whose words occur together far more often than apart, from partitioned suffix trees.

The suffixes of all texts, cut to a few words, form a tree: a phrase is a node, and its count the
total of the leaves below.  The tree of a corpus fits no machine, so it is partitioned vertically:
suffixes are dealt out by their first words, by more of them where a beginning has too many
suffixes, and each group builds its subtree on its own.

Most of the tree would be phrases seen once.  A phrase can't be frequent unless each pair of its
words is, so pairs are counted first, and suffixes end where a rare pair begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.llm.shared import Shared
from reelmetrics.llm.words import Block, blocks, byte_set, run_hashes
from reelmetrics.session import stored

_BREAKS = byte_set(b".,;:!?\n\x0b\x0c\r")
_SEPARATORS = _BREAKS | byte_set(b" \t")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: Distinct suffixes that one group of the tree may hold.
GROUP = 200_000
#: Places of the filter of frequent pairs, a power of two: 16 MB, whatever the corpus.
_FILTER = 1 << 27
#: Bytes of text whose suffixes are written out at once; they take many times as much.
_PIECE = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _lower(block: Block) -> Block:
    return Block(_LOWER[block.data], block.starts, block.ends, block.text, block.number, block.own)


def _joined(block: Block) -> np.ndarray:
    """Whether each word and the next stand in the same piece of the same text."""
    if not len(block.starts):
        return np.empty(0, bool)
    breaks = np.concatenate(([0], np.cumsum(_BREAKS[block.data])))
    joined = np.zeros(len(block.starts), bool)
    joined[:-1] = (breaks[block.ends[:-1]] == breaks[block.starts[1:]]) & (block.text[:-1] == block.text[1:])
    return joined


def _pairs(block: Block, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every word in its language, one of it and the next, and whether both lie within a piece."""
    hashes = block.hashes() ^ langs[block.text]
    pairs = np.zeros(len(hashes), np.uint64)
    pairs[:-1] = run_hashes(hashes, 2)
    return hashes, pairs, _joined(block)


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    found = langs.dictionary_encode()
    hashes = [xxhash.xxh64_intdigest(lang) for lang in found.dictionary.to_pylist()]
    return np.array(hashes, np.uint64)[found.indices.to_numpy()]


def count_pairs(texts: DataFrame, longest: int) -> DataFrame:
    """``pair`` (a hash) and ``n`` of all neighbouring words of ``texts`` (``lang``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _lang_hashes(batch["lang"])
            for block in blocks(batch["text"], _SEPARATORS, longest):
                _, pairs, joined = _pairs(_lower(block), langs)
                found, n = np.unique(pairs[:block.own][joined[:block.own]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["pair", "n"])

    return texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """The hashes of ``pairs`` as a set of bits of fixed size; others may seem to be in it, which costs work but no result."""
    place = F.pmod("pair", F.lit(_FILTER)) + 1  # bitmaps count from 1
    parts = pairs.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = np.zeros((_FILTER // 32768, 4096), np.uint8)
    for row in parts:
        found[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def _is_set(bits: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    place = pairs & np.uint64(_FILTER - 1)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def _cut(block: Block, first: np.ndarray, words: np.ndarray) -> pa.Array:
    """The phrases of ``words`` words from ``first`` on, joined by single spaces."""
    lengths = (block.ends - block.starts)
    at = np.concatenate(([0], np.cumsum(lengths + 1)))
    # All words end to end, with one space after each.
    source = np.arange(at[-1]) - np.repeat(at[:-1], lengths + 1)
    space = source == np.repeat(lengths, lengths + 1)
    source += np.repeat(block.starts, lengths + 1)
    squeezed = np.where(space, np.uint8(32), np.append(block.data, np.uint8(32))[source])
    begin, sizes = at[first], at[first + words] - 1 - at[first]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    data = squeezed[np.arange(ends[-1]) - np.repeat(ends[:-1] - begin, sizes)]
    return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def frequent_suffixes(texts: DataFrame, frequent: np.ndarray, longest: int) -> DataFrame:
    """``lang``, ``suffix`` and ``n``: of every word the words from there on, up to the first rare pair."""
    shared = Shared(texts.sparkSession, frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _lang_hashes(batch["lang"])
            for block in blocks(batch["text"], _SEPARATORS, longest, _PIECE):
                block = _lower(block)
                hashes, pairs, joined = _pairs(block, langs)
                joined &= _is_set(shared.value, pairs)
                words = np.ones(len(joined), np.int64)
                whole, going = hashes.copy(), np.ones(len(joined), bool)
                for i in range(1, longest):
                    going[:-i] &= joined[i - 1:-1] if i > 1 else joined[:-1]
                    going[-i:] = False
                    at = np.flatnonzero(going)
                    words[at] += 1
                    whole[at] = (whole[at] ^ whole[at] >> np.uint64(29)) * _MIX + hashes[at + i]
                found, first, n = np.unique(whole[:block.own], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(pa.array(block.text[first])), _cut(block, first, words[first]), pa.array(n)], ["lang", "suffix", "n"])

    return (
        texts.mapInArrow(run, "lang string, suffix string, n long")
        .groupBy("lang", "suffix").agg(F.sum("n").alias("n"))
    )


def _subtrees(table: pa.Table) -> pa.Table:
    """The phrases of one group's subtrees, each with the total of the leaves below it."""
    table = table.sort_by([("lang", "ascending"), ("suffix", "ascending")])
    found: list[tuple[str, str, int]] = []
    path: list[list] = []  # word and total of each node down to the last leaf

    def leave(depth: int) -> None:
        while len(path) > depth:
            phrase, total = " ".join(word for word, _ in path), path.pop()[1]
            found.append((lang, phrase, total))
            if path:
                path[-1][1] += total

    lang = None
    for own, suffix, n in zip(*(table[c].to_pylist() for c in ("lang", "suffix", "n"))):
        words, same = suffix.split(" "), 0
        while own == lang and same < min(len(path), len(words)) and path[same][0] == words[same]:
            same += 1
        leave(same)
        lang = own
        path.extend([word, 0] for word in words[same:])
        path[-1][1] += n
    leave(0)
    columns = zip(*found) if found else ((), (), ())
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["lang", "phrase", "n"])


def _first_words(text: Column | str, words: Column) -> Column:
    return F.call_function("substring_index", text, F.lit(" "), words)


def count_phrases(suffixes: DataFrame, longest: int, group: int = GROUP) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for every beginning of ``suffixes``."""
    size = suffixes.count()
    rows = suffixes.withColumn("beginning", _first_words("suffix", F.lit(1)))
    for words in range(2, longest + 1):
        crowded = stored(rows.groupBy("lang", "beginning").count().where(F.col("count") > group), "crowded-beginnings")
        if crowded.isEmpty():
            break
        rows = rows.join(crowded, ["lang", "beginning"], "left").select(
            *suffixes.columns, F.when(F.isnotnull("count"), _first_words("suffix", F.lit(words))).otherwise(F.col("beginning")).alias("beginning"))
    return (
        rows.groupBy(F.pmod(F.xxhash64("lang", "beginning"), F.lit(2 * size // group + 1)).alias("group"))
        .applyInArrow(_subtrees, "lang string, phrase string, n long")
        # Phrases above a crowded beginning have leaves in several groups.
        .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    )


def _weakest_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Every phrase of two or more words with the cut that explains it best: the lowest score, the first of equal ones."""
    size = F.size(F.split("phrase", " "))
    cuts = phrases.where(size > 1).select(
        "lang", "phrase", F.col("n").alias("a"), size.alias("words"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"),
    ).select("lang", "phrase", "a", "k", _first_words("phrase", F.col("k")).alias("left"), _first_words("phrase", F.col("k") - F.col("words")).alias("right"))
    # A part is at least as frequent as the whole, so the table has it.
    parts = phrases.select("lang", "phrase", "n")
    scored = (
        cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"])
        .join(parts.toDF("lang", "right", "r"), ["lang", "right"])
        .join(totals, "lang")
    )
    whole = [F.col(c).cast("decimal(19,0)") for c in ("a", "total", "l", "r")]
    scored = scored.withColumn("above", F.lit(1000).cast("decimal(4,0)") * whole[0] * whole[1]).withColumn("below", whole[2] * whole[3])
    return scored.groupBy("lang", "phrase", "a", "total").agg(
        F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))


def _parts_of_longer(phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``a`` of all phrases inside a longer one that is as frequent."""
    words = F.split("phrase", " ")
    size = F.size(words)
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda at: F.array_join(F.slice(words, at, length), " "))))
    return phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("a")).distinct()


def find_collocations(documents: DataFrame, longest: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of every language, those first whose words belong together most.

    A phrase doesn't cross punctuation or line ends; A-Z are lower-cased.  Its score compares how often it
    occurs (``a``, at least ``min_count``) with how often its two parts (``l``, ``r``) would meet by chance
    among the ``n`` words of its language, in thousandths, at the cut where that is least surprising.  A
    phrase that only occurs inside a longer one is left out.  Returns ``lang`` (``und`` if null), ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A null text has no words and repeated rows count each.  An empty table gives no rows.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent = pair_filter(count_pairs(texts, longest).where(F.col("n") >= min_count))
    suffixes = stored(frequent_suffixes(texts, frequent, longest), "suffixes")
    counted = stored(count_phrases(suffixes, longest), "phrases")
    totals = stored(counted.where(~F.contains("phrase", F.lit(" "))).groupBy("lang").agg(F.sum("n").alias("total")), "words")
    phrases = counted.where(F.col("n") >= min_count)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        _weakest_cuts(phrases, totals).join(_parts_of_longer(phrases), ["lang", "phrase", "a"], "left_anti")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    )
