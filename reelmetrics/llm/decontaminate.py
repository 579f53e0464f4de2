"""Benchmark decontamination with suffix arrays of the training texts.

Each task sorts the word suffixes of its shard of documents and looks up every suffix of the
benchmark by binary search, which yields all verbatim matches and their places.  A suffix is
only filed if all the words a match needs occur in the benchmark, so the arrays are short.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.shared import Shared
from reelmetrics.llm.text import buffers, chunks, hash_words
from reelmetrics.session import stored

#: Bytes of benchmark text that are sent to every executor at once; a larger benchmark is searched part by part.
PART_BYTES = 8 << 20


@dataclass
class Benchmark:
    """All suffixes of the benchmark texts, cut to a window of words.

    ``vocabulary`` holds the sorted word hashes; word i of it has the number i + 1.  Row r of
    ``windows`` holds the numbers of a distinct window, padded with zeros if its item is shorter,
    and ``places`` lists where windows occur: window, item and first word in the item, by window.
    """

    size: int
    names: list[str | None]
    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    places: np.ndarray

    @staticmethod
    def of(names: list[str | None], texts: pa.Array, size: int) -> Benchmark:
        words, starts = hash_words(*buffers(texts))
        vocabulary, numbers = np.unique(words, return_inverse=True)
        windows, places = [np.empty((0, size), np.int64)], [np.empty((0, 2), np.int64)]
        for item, (first, last) in enumerate(zip(starts[:-1], starts[1:])):
            if first == last:
                continue
            count = max(1, last - first - size + 1)
            own = np.zeros((count, size), np.int64)
            own[:, :last - first] = numbers[first + np.arange(count)[:, None] + np.arange(min(size, last - first))] + 1
            windows.append(own)
            places.append(np.column_stack((np.full(count, item), np.arange(count))))
        windows, window = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
        places = np.column_stack((window.ravel(), np.concatenate(places)))
        return Benchmark(size, names, vocabulary, windows, (windows > 0).sum(axis=1), places[np.argsort(places[:, 0], kind="stable")])

    def number(self, words: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words that the benchmark hasn't."""
        at = np.searchsorted(self.vocabulary, words)
        known = self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == words
        return np.where(known, at + 1, 0)


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings with the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def find_windows(benchmark: Benchmark, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where benchmark windows occur in a shard: word positions and windows; and where each text's words begin."""
    words, of_text = hash_words(data, offsets)
    nothing = np.empty(0, np.int64)
    if not len(words) or not len(benchmark.windows):
        return nothing, nothing, of_text
    numbers = benchmark.number(words)
    # How many words from here on occur in the benchmark, up to the end of the text.
    ends = np.unique(np.concatenate((np.flatnonzero(numbers == 0), of_text[1:])))
    position = np.arange(len(words))
    run = ends[np.minimum(np.searchsorted(ends, position, "right"), len(ends) - 1)] - position
    run[numbers == 0] = 0
    suffixes = np.flatnonzero(run >= benchmark.lengths.min())
    within = np.arange(benchmark.size)
    rows = np.append(numbers, 0)[np.minimum(suffixes[:, None] + within, len(numbers))]
    keys = _keys(np.where(within < run[suffixes, None], rows, 0))
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]
    # A window is the beginning of all suffixes between itself and itself with the largest ending.
    low = np.searchsorted(keys, _keys(benchmark.windows))
    padded = np.where(benchmark.windows > 0, benchmark.windows, 2**32 - 1)
    high = np.searchsorted(keys, _keys(padded), "right")
    count = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(low)), count)
    at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    return suffixes[at], window, of_text


def search_texts(benchmark: Benchmark, data: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    """What ``search_documents`` reports of each text of a shard."""
    position, window, of_text = find_windows(benchmark, data, offsets)
    length = benchmark.lengths[window]
    change = np.zeros(of_text[-1] + 1, np.int64)
    np.add.at(change, position, 1)
    np.add.at(change, position + length, -1)
    covered = np.cumsum(change)[:-1] > 0
    hit = np.concatenate(([0], np.cumsum(covered)))
    # Stretches of covered words, cut where a text begins.
    edge = np.zeros(len(covered) + 1, bool)
    edge[of_text] = True
    begins = np.flatnonzero(covered & (edge[:-1] | ~np.append(False, covered[:-1])))
    ends = np.flatnonzero(covered & (edge[1:] | ~np.append(covered[1:], False))) + 1
    own_text = np.searchsorted(of_text, begins, "right") - 1
    stretches = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(own_text, np.arange(len(offsets))), pa.int32()),
        pa.StructArray.from_arrays([pa.array(begins - of_text[own_text]), pa.array(ends - of_text[own_text])], ["start", "end"]))

    # Pair every occurrence with each place in the benchmark that has the same window.
    first = np.searchsorted(benchmark.places[:, 0], np.arange(len(benchmark.windows) + 1))
    count = first[window + 1] - first[window]
    place = np.repeat(first[window] - np.cumsum(count) + count, count) + np.arange(count.sum())
    _, item, word = benchmark.places[place].T
    position, length = np.repeat(position, count), np.repeat(length, count)
    text = np.searchsorted(of_text, position, "right") - 1

    # Windows that follow each other in both texts make one longer match.
    order = np.lexsort((position, position - word, item, text))
    text, position, length, item, word = (x[order] for x in (text, position, length, item, word))
    follows = np.zeros(len(text), bool)
    follows[1:] = (np.diff(text) == 0) & (np.diff(item) == 0) & (np.diff(position) == 1) & (np.diff(word) == 1)
    begin = np.flatnonzero(~follows)
    size = np.diff(begin, append=len(text)) - 1 + length[begin]
    order = np.lexsort((position[begin], -size, text[begin]))
    matched, best = np.unique(text[begin][order], return_index=True)
    longest, longest_at = np.zeros(len(offsets) - 1, np.int64), np.full(len(offsets) - 1, -1)
    longest[matched] = size[order][best]
    longest_at[matched] = position[begin][order][best] - of_text[matched]

    pairs = np.unique(np.column_stack((text, item)), axis=0)
    own = np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(1, len(offsets) - 1)))
    items = [sorted({benchmark.names[i] for i in found.tolist()} - {None}) for found in own]
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(of_text)), pa.array(np.diff(hit[of_text])), pa.array(items, pa.list_(pa.string())),
         pa.array(longest), pa.array(longest_at), stretches],
        ["n_words", "n_hit", "items", "longest", "longest_at", "stretches"])


def benchmark_parts(benchmark: DataFrame, part_bytes: int = PART_BYTES) -> list[DataFrame]:
    """``benchmark`` in parts of about ``part_bytes`` of text; an item is never divided."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // part_bytes + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    return [benchmark.where(part == i) for i in range(count)] if count > 1 else [benchmark]


def benchmark_search(benchmark: DataFrame, window: int = 10):
    """A function from a text column to a struct of the matches with one part of a benchmark (``item_id``, ``text``)."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").toArrow().combine_chunks()
    texts = items["text"].combine_chunks() if items.num_rows else pa.array([], pa.string())
    shared = Shared(benchmark.sparkSession, Benchmark.of(items["item_id"].to_pylist(), texts, window))

    @F.arrow_udf(
        "n_words long, n_hit long, items array<string>, longest long, longest_at long, stretches array<struct<start:long,end:long>>")
    def search(texts: pa.Array) -> pa.Array:
        found = [search_texts(shared.value, data, offsets) for data, offsets in chunks(texts)]
        return pa.concat_arrays(found) if found else search_texts(shared.value, *buffers(texts))

    return search


def _words_inside(stretches: Column) -> Column:
    """How many words lie in any of ``stretches``, which may overlap."""
    found = F.aggregate(
        F.array_sort(stretches), F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end")),
        lambda sum, next: F.struct(
            (sum.words + F.greatest(next.end - F.greatest(next.start, sum.end), F.lit(0))).alias("words"),
            F.greatest(sum.end, next.end).alias("end")))
    return found.words


def _united(documents: DataFrame, parts: list[DataFrame], window: int) -> DataFrame:
    """What ``search_documents`` returns, from one search for every part after another."""
    row = [F.col("doc_id"), F.xxhash64("text").alias("version")]
    columns = ["items", "longest", "longest_at", "stretches"]
    searches = []
    for part in parts:
        found = documents.select(*row, benchmark_search(part, window)("text").alias("found")).select("doc_id", "version", "found.*")
        searches.append(stored(found if not searches else found.where("n_hit > 0"), "benchmark-part"))
    matches = searches[0].where("n_hit > 0").select("doc_id", "version", *columns)
    for found in searches[1:]:
        matches = matches.union(found.select("doc_id", "version", *columns))
    best = F.max(F.struct("longest", (-F.col("longest_at")).alias("before")))
    united = matches.groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        _words_inside(F.flatten(F.collect_list("stretches"))).alias("n_hit"), best.alias("best"))
    every = searches[0].select("doc_id", "version", "n_words")
    return every.join(united, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("version").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("best.longest", F.lit(0)).alias("longest"), F.coalesce(-F.col("best.before"), F.lit(-1)).alias("longest_at"))


def search_documents(documents: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """Verbatim matches of ``window`` or more words between every document and a benchmark.

    Words are runs of letters, digits and non-ASCII characters, compared with A-Z lower-cased.  An
    item with fewer words than ``window`` has to occur whole; one without words never does.

    Returns ``doc_id``; ``n_words``; ``n_hit``, the words inside any match; ``items``, the sorted
    distinct ids (as text) of the items matched; and ``longest`` and ``longest_at``, the words in the
    longest match and the place of its first word (0 and -1 if there is none).  A null text has no
    words, items without an id count as hits but aren't listed, and repeated rows are searched
    each.  An empty table gives no rows, and an empty benchmark no matches.
    """
    parts = benchmark_parts(benchmark, part_bytes)
    if len(parts) > 1:
        return _united(documents, parts, window)
    found = benchmark_search(benchmark, window)("text").alias("found")
    return documents.select("doc_id", found).select("doc_id", "found.*").drop("stretches")


def report_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Counts of matched words and items of every document, and a digest of the items."""
    return search_documents(documents, benchmark).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest", "longest_at",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """The documents without any match, with all their columns."""
    first, *others = benchmark_parts(benchmark, part_bytes)
    kept = documents.where(benchmark_search(first, window)("text").n_hit == 0)
    for part in others:
        # Stored in between, so that no worker holds two parts.
        kept = stored(kept, "clean-documents")
        kept = kept.where(benchmark_search(part, window)("text").n_hit == 0)
    return kept
