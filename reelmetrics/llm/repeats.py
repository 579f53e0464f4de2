"""Removal of passages that an earlier document holds already, by seed and extend.

Every run of ``window`` words has an anchor: the one of its shorter runs with the least hash.
The anchor depends on the run's words alone, so equal passages have equal anchors, wherever they
stand (winnowing).  Documents are joined on their anchors: all windows that extend one anchor to
the left and right are dealt to the same bin, where equal windows meet, and the one in the
smallest document stays.  What overlaps or adjoins is one maximal repeat.

Neither a pair of documents nor a pair of places is ever formed.  A block of texts settles its own
repeats first, so a passage that very many documents hold reaches its bin once a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.text import buffers
from reelmetrics.llm.words import blocks, byte_set, run_hashes

SPACE = byte_set(b" \t\n\x0b\x0c\r")
#: Words of an anchor, and bytes of text whose windows share a bin.
ANCHOR, BIN_BYTES = 5, 1 << 20
#: Bytes kept of a window's hash.  Its bin adds more, as windows of different bins are never compared.
_HASH = 7
_PIECE = 1 << 20
_FIRST_ID = -(2**63)
_PLACES = "bin long, doc array<long>, start array<long>, windows array<int>, hashes binary"


def anchors(grams: np.ndarray, reach: int) -> np.ndarray:
    """The place of the least of every ``reach`` neighbouring hashes, the first one if equal."""
    count = max(0, len(grams) - reach + 1)
    least, at = grams[:count].copy(), np.arange(count)
    for i in range(1, reach):
        less = grams[i:count + i] < least
        least[less] = grams[i:count + i][less]
        at[less] = np.flatnonzero(less) + i
    return at


def _later(doc: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Whether a smaller document has equal ``keys``."""
    order = np.lexsort((doc, *keys))
    new = np.zeros(len(doc), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    first = np.flatnonzero(new)
    later = np.empty(len(doc), bool)
    later[order] = doc[order] > np.repeat(doc[order][first], np.diff(first, append=len(doc)))
    return later


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))


def _deal(window: int, bins: int):
    """Deal the windows of all texts to bins, by their anchors."""

    def packed(texts: pa.Array, docs: np.ndarray, versions: np.ndarray) -> Iterator[pa.RecordBatch]:
        for block in blocks(texts, SPACE, window - 1):
            hashes = block.hashes()
            whole = run_hashes(hashes, window)
            grams = run_hashes(hashes, ANCHOR)
            at = anchors(grams, window - ANCHOR + 1)
            own = min(block.own, len(whole))
            begin = np.flatnonzero(block.text[:own] == block.text[window - 1:window - 1 + own])
            if not len(begin):
                continue
            # Neighbouring windows with the same anchor stay together.
            new = np.ones(len(begin), bool)
            new[1:] = (np.diff(begin) != 1) | (np.diff(at[begin]) != 0)
            first = np.flatnonzero(new)
            count = np.diff(first, append=len(begin))
            start = begin[first]
            doc = docs[block.text[start]]
            place = block.number[start] + versions[block.text[start]]
            # The first and the last window hold all the words between.
            known = _later(doc, whole[start], whole[start + count - 1], count)
            bin_of = (grams[at[start]] % np.uint64(bins)).astype(np.int64)
            bin_of[known] = -1 - bin_of[known]
            order = np.argsort(bin_of, kind="stable")
            bin_of, start, count, doc, place = (x[order] for x in (bin_of, start, count, doc, place))
            ends = np.flatnonzero(np.append(bin_of[1:] != bin_of[:-1], True)) + 1
            sent = count * (bin_of >= 0)
            each = np.repeat(start - np.cumsum(sent) + sent, sent) + np.arange(sent.sum())
            data = whole[each].view(np.uint8).reshape(-1, 8)[:, :_HASH].tobytes()
            cuts = np.append(0, np.cumsum(sent)[ends - 1] * _HASH).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(bin_of[ends - 1]), _lists(doc, ends), _lists(place, ends), _lists(count.astype(np.int32), ends),
                pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(cuts), pa.py_buffer(data)]),
            ], ["bin", "doc", "start", "windows", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from packed(batch["text"], batch["id"].to_numpy(), batch["version"].to_numpy() << 32)

    return run


def _extend(window: int):
    """The stretches of one bin that a smaller document holds too."""

    def run(table: pa.Table) -> pa.Table:
        doc, start, count = (table[c].combine_chunks().flatten().to_numpy() for c in ("doc", "start", "windows"))
        if table["bin"][0].as_py() < 0:
            end = start + count - 1 + window
        else:
            data = np.frombuffer(b"".join(x.as_buffer() for x in table["hashes"]), np.uint8).reshape(-1, _HASH)
            hashes = np.zeros((len(data), 8), np.uint8)
            hashes[:, :_HASH] = data
            run_of = np.repeat(np.arange(len(doc)), count)
            later = np.flatnonzero(_later(doc[run_of], hashes.view(np.uint64).ravel()))
            place = (np.arange(len(run_of)) - np.repeat(np.cumsum(count) - count, count) + start[run_of])[later]
            new = np.ones(len(later), bool)
            new[1:] = (np.diff(later) != 1) | (np.diff(run_of[later]) != 0)
            first = np.flatnonzero(new)
            doc, start = doc[run_of[later[first]]], place[first]
            end = place[np.append(first[1:], len(later)) - 1] + window if len(first) else start
        return pa.table({"id": doc, "start": start, "end": end})

    return run


def _without(text: bytes, spans: np.ndarray) -> tuple[bytes, int, int]:
    """The words outside ``spans``, joined by spaces; how many words there are; and how many are inside."""
    inside = np.zeros(int(spans[:, 1].max()) if len(spans) else 0, bool)
    for start, end in spans.tolist():
        inside[start:end] = True
    kept, at, number = [], 0, 0
    while at < len(text):
        end = at + _PIECE
        while end < len(text) and not SPACE[text[end]]:
            end += 1
        words = text[at:end].split()
        gone = inside[number:number + len(words)]
        at, number = end, number + len(words)
        if gone.any():
            words = [*compress(words, ~gone), *words[len(gone):]]
        if words:
            kept.append(b" ".join(words))
    return b" ".join(kept), number, int(inside.sum())


def _keep():
    """A function from a text and its repeats to what is left."""

    @F.arrow_udf("text string, n_words long, n_removed long")
    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = buffers(texts)
        found = []
        for first, last, own in zip(offsets[:-1], offsets[1:], spans):
            own = own.values.flatten() if own.is_valid else ((), ())
            found.append(_without(data[first:last].tobytes(), np.column_stack(own).astype(np.int64).reshape(-1, 2)))
        text, words, removed = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(text, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
            ["text", "n_words", "n_removed"])

    return keep


def _version(text: Column) -> Column:
    """Tells texts apart that share an id."""
    return F.pmod(F.xxhash64(text), F.lit(1 << 24))


def find_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """Where documents repeat ``window`` or more words of a document with a smaller ``doc_id``.

    Returns ``id`` (``doc_id``, or the smallest number if it is null), ``version`` (a checksum of the
    text), and ``start`` and ``end`` (exclusive), the numbers of words.  The stretches of a document
    may overlap.  Words are separated by ASCII white space and compared unchanged.  Rows that share a
    ``doc_id`` don't repeat each other, and texts with fewer words than ``window`` nothing.
    """
    if window < ANCHOR:
        raise ValueError(f"a window has at least {ANCHOR} words")
    rows = documents.select(F.coalesce("doc_id", F.lit(_FIRST_ID)).alias("id"), "text", _version(F.col("text")).alias("version"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = (
        rows.mapInArrow(_deal(window, size // BIN_BYTES + 1), _PLACES)
        .groupBy("bin").applyInArrow(_extend(window), "id long, start long, end long")
    )
    low = (1 << 32) - 1
    return found.select(
        "id", F.shiftright("start", 32).alias("version"),
        F.col("start").bitwiseAND(low).alias("start"), F.col("end").bitwiseAND(low).alias("end"))


def drop_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """The texts without passages that a document with a smaller ``doc_id`` holds too.

    Returns ``doc_id``, ``text`` (the words left, joined by one space), ``n_words`` and ``n_removed``.
    A word goes if any repeated run of ``window`` words covers it, judged on the texts as given.  A null
    or empty text has no words, equal rows stay alike, and an empty table gives no rows.
    """
    spans = find_repeats(documents, window).groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(_FIRST_ID)).alias("id"), _version(F.col("text")).alias("version"))
    return (
        rows.join(spans, ["id", "version"], "left")
        .select("doc_id", _keep()("text", "spans").alias("kept")).select("doc_id", "kept.*")
    )


def report_repeats(documents: DataFrame) -> DataFrame:
    """Counts of words and removed words of every document, and a digest of what is left."""
    return drop_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
