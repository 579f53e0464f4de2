"""Grouping of spelling variants: words that differ by a single edit, compared in dense tiles.

Two words differ by one inserted, deleted or replaced character exactly if the lengths of their
common prefix and suffix add up to one less than the longer word.  One of the two then spans half
of the shorter word, so words are filed by their first and by their last half, and only meet
inside a file.  A file is cut into blocks, and every pair of blocks is a tile of its own: two
padded matrices of code points, compared column by column.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.session import stored

#: Words in a block of a file; a tile compares two blocks.
BLOCK = 1000
_LETTERS = "A-Za-zÀ-ÿ"
_RUN, _BREAK = re.compile(f"[{_LETTERS}]+"), re.compile(f"[^{_LETTERS}]")
_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
#: Characters of a text split at once, and distinct words counted before they are handed on.
_PIECE, _HELD = 1 << 20, 200_000


def text_words(text: str) -> Counter[str]:
    """The words of a text with A-Z lower-cased: longest runs of Latin letters."""
    found: Counter[str] = Counter()
    at = 0
    while at < len(text):
        end = _BREAK.search(text, at + _PIECE)
        end = end.start() if end else len(text)
        found.update(_RUN.findall(text[at:end].translate(_LOWER)))
        at = end
    return found


def with_slips(doc_id: int | None, words: Counter[str], one_in: int) -> Iterator[tuple[str, int]]:
    """The words, of which one in ``one_in`` loses a character, chosen by a checksum of document and word."""
    start = "" if doc_id is None else str(doc_id)
    for word, times in words.items():
        mark = zlib.crc32(f"{start}:{word}".encode())
        if mark % one_in == 0:
            at = mark % len(word)
            word = word[:at] + word[at + 1:]
        yield word, times


def count_words(documents: DataFrame, slips_one_in: int | None = None, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``: the words of at least ``min_chars`` characters that occur ``min_count`` times or more.

    ``slips_one_in`` spoils some words on purpose, which gives the grouping known variants to find.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = text_words(text.as_py() or "")
                for word, times in with_slips(doc_id.as_py(), words, slips_one_in) if slips_one_in else words.items():
                    if len(word) >= min_chars:
                        found[word] += times
                if len(found) >= _HELD:
                    yield packed(found)
                    found.clear()
        yield packed(found)

    def packed(found: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return (
        documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    )


def code_points(words: list[str], width: int) -> np.ndarray:
    """One row a word, padded with zeros."""
    return np.array([w.ljust(width, "\0") for w in words], f"U{width}").view(np.uint32).reshape(-1, width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The length of the common beginning of every row of ``a`` and every row of ``b``."""
    same, length = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.uint16)
    for x, y in zip(a.T, b.T):
        # A padded place ends a word.
        same &= (x[:, None] == y) & (x > 0)[:, None]
        if not same.any():
            break
        length += same
    return length


def single_edits(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and ``b`` of all pairs of words that differ by one edit."""
    width = max(map(len, [*a, *b]))
    sizes_a, sizes_b = np.array([*map(len, a)]), np.array([*map(len, b)])
    longer = np.maximum(sizes_a[:, None], sizes_b)
    prefix = _common(code_points(a, width), code_points(b, width))
    suffix = _common(code_points([w[::-1] for w in a], width), code_points([w[::-1] for w in b], width))
    # Of equal words, and where repeated characters let both overlap, the sum is larger.
    near = (np.abs(sizes_a[:, None] - sizes_b) <= 1) & (prefix < longer) & (prefix + suffix.astype(np.int64) >= longer - 1)
    return np.nonzero(near)


def _half(word: Column, size: Column, last: bool) -> Column:
    """The first or last half of a word whose partner has at least ``size`` characters."""
    half = F.floor(size / 2).cast("int")
    return F.substring(word, F.length(word) - half + 1, half) if last else F.substring(word, F.lit(1), half)


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that differ by one edit, from both sides: ``word``, ``near``, ``near_n``."""
    size = F.length("word")
    # Words of the shorter length and of one more share a file, which is named by that length.
    files = F.array(*(
        F.struct(s.alias("short"), F.lit(last).alias("last"), _half(F.col("word"), s, last).alias("half"))
        for s in (size, size - 1) for last in (False, True)))
    filed = words.select("word", "n", F.explode(files).alias("file"))
    # A file of s words has s / block blocks; a hash of the word picks one.
    blocks = filed.groupBy("file").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    tiles = (
        filed.join(blocks, "file").withColumn("own", own).withColumn("other", F.explode(others))
        .select("word", "n", "own", F.struct("file", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).alias("tile"))
    )

    def compare(tile: pa.Table) -> pa.Table:
        name = tile["tile"][0].as_py()
        short, last, half = name["file"]["short"], name["file"]["last"], len(name["file"]["half"])
        words, counts, own = tile["word"].to_pylist(), tile["n"].to_numpy(), tile["own"].to_numpy()
        left, right = np.flatnonzero(own == name["a"]), np.flatnonzero(own == name["b"])
        a, b = single_edits([words[i] for i in left], [words[i] for i in right])
        a, b = left[a], right[b]
        pairs = [
            (i, j) for i, j in zip(a.tolist(), b.tolist())
            # Pairs of the longer length belong to the next file, and those that share both halves to the first.
            if min(len(words[i]), len(words[j])) == short and (i < j or name["a"] != name["b"])
            and not (last and words[i][:half] == words[j][:half])
        ]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        names = np.array(words, object)
        return pa.table({
            "word": pa.array([*names[a], *names[b]], pa.string()),
            "near": pa.array([*names[b], *names[a]], pa.string()),
            "near_n": pa.array(np.concatenate((counts[b], counts[a])), pa.int64()),
        })

    return tiles.groupBy("tile").applyInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``form``; each round doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "word-roots")
        links = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return links


def group_variants(words: DataFrame, times: int = 2, block: int = BLOCK) -> DataFrame:
    """Lead every word of ``words`` (``word``, ``n``) to the spelling it is probably a variant of.

    Returns ``word``; ``form``, its most frequent near word (of equal ones the first in code-point
    order) if that is at least ``times`` (2 or more) times as frequent, else null; ``root``, where following the forms
    ends, the word itself without a form; ``n``; ``n_near``, how many near words it has; and ``form_n``.
    Words are distinct and not null; an empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words, block).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= times * F.col("n"), F.col("best")).alias("best"),
    ).select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")), "near-words")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def report_variants(documents: DataFrame) -> DataFrame:
    """The variants among the words of all documents, one in 97 words spoilt on purpose."""
    return group_variants(count_words(documents, slips_one_in=97))
