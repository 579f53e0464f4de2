"""Language identification by cross-parsing entropy.

A text is parsed from left to right into the longest phrases that occur in labelled text of a
language.  Text of the same language needs few phrases.  A suffix automaton per language
gives the longest matches; it is kept as a dense table, so many pieces of text take each
step together.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.llm.shared import Shared
from reelmetrics.llm.text import chunks

#: Labelled text learnt from: so many excerpts a language, of so many characters each.
EXCERPTS, EXCERPT_CHARS = 80, 250
#: Texts are parsed in pieces of this many bytes, all at the same time; phrases go on from one to the next.
PIECE = 512
_NEW_PHRASE, _STATE = np.int32(-(2**31)), np.int32(2**31 - 1)

_LETTERS = (np.arange(256) >= 128) | (np.arange(256) >= 97) & (np.arange(256) < 123)


def alphabet(texts: list[np.ndarray]) -> np.ndarray:
    """Symbols of bytes: 0 for all that aren't letters, one for each letter byte in ``texts``, one for the rest."""
    seen = np.zeros(256, bool)
    for text in texts:
        seen[text] = True
    seen &= _LETTERS
    found = np.where(_LETTERS, seen.sum() + 1, 0)
    found[seen] = np.arange(1, seen.sum() + 1)
    return found.astype(np.uint8)


def spell(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased UTF-8 as symbols, each run of non-letters as one, and the new offsets."""
    found = letters[data]
    keep = found > 0
    keep[1:] |= found[:-1] > 0
    sizes = [np.count_nonzero(keep[a:b]) for a, b in pairwise(offsets.tolist())]
    return found[keep], np.cumsum([0, *sizes])


def automaton(text: np.ndarray, width: int) -> np.ndarray:
    """The suffix automaton of ``text`` as a table from state and symbol to the next state.

    States are row offsets.  Where no transition exists, the entry starts a new phrase with the
    symbol and carries the flag ``_NEW_PHRASE``.  The last of the ``width`` symbols is padding.
    """
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text.tolist():
        state = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = state
            at = link[at]
        if at >= 0:
            follower = steps[at][symbol]
            if length[follower] != length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[follower]))
                length.append(length[at] + 1)
                link.append(link[follower])
                while at >= 0 and steps[at].get(symbol) == follower:
                    steps[at][symbol] = copy
                    at = link[at]
                link[follower] = copy
                follower = copy
            link[state] = follower
        last = state
    # A symbol that the text hasn't is a phrase of its own: whatever follows it starts anew.
    first = np.full(width, len(steps) * width, np.int32)
    for symbol, state in steps[0].items():
        first[symbol] = state * width
    table = np.tile(first | _NEW_PHRASE, (len(steps) + 1, 1))
    table[0] = first
    for state, known in enumerate(steps):
        table[state, list(known)] = np.array(list(known.values()), np.int32) * width
    table[:, -1] = 0
    return table.ravel()


def _parse(table: np.ndarray, pieces: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
    """Phrases that begin in each piece, but for a text's first one; ``goes_on`` tells whether the next piece is of the same text.

    All pieces are parsed at once, as if a phrase began with each, and then again from where the
    piece before really ended.  Nearly all end as they did the first time.  What follows the others
    is parsed in order.
    """
    start, end, found = (np.zeros(len(pieces), np.int32) for _ in range(3))
    again = np.arange(len(pieces))
    for _ in range(2):
        state, begun = start[again], np.zeros(len(again), np.int32)
        for step in np.ascontiguousarray(pieces[again].T):
            entry = table.take(state + step)
            begun += entry < 0
            state = entry & _STATE
        end[again], found[again] = state, begun
        before, start = start, np.zeros(len(pieces), np.int32)
        start[1:][goes_on[:-1]] = end[:-1][goes_on[:-1]]
        again = np.flatnonzero(start != before)
    entries, done = memoryview(table), -1
    for piece in again.tolist():
        state = int(start[piece])
        while piece > done:
            begun = 0
            for symbol in pieces[piece].tolist():
                state = entries[state + symbol]
                if state < 0:
                    begun += 1
                    state &= 0x7FFFFFFF
            found[piece], same, end[piece], done = begun, state == end[piece], state, piece
            if same or not goes_on[piece]:
                break
            piece += 1
    return found


@dataclass
class LanguageModel:
    """A suffix automaton for each language, in the order of ``languages``."""

    languages: list[str]
    letters: np.ndarray
    tables: list[np.ndarray]

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases per byte of each text (rows) in each language (columns); texts are lower-cased UTF-8."""
        text, offsets = spell(data, offsets, self.letters)
        sizes = np.diff(offsets)
        pieces = -(-sizes // PIECE)
        of = np.repeat(np.arange(len(pieces)), pieces)
        symbols = np.full(len(of) * PIECE, self.letters.max() + 1, np.uint8)
        for first, start, size in zip((np.cumsum(pieces) - pieces).tolist(), offsets.tolist(), sizes.tolist()):
            symbols[first * PIECE:first * PIECE + size] = text[start:start + size]
        goes_on = np.append(of[1:] == of[:-1], False)
        counts = np.empty((len(pieces), len(self.tables)))
        for k, table in enumerate(self.tables):
            counts[:, k] = np.bincount(of, _parse(table, symbols.reshape(-1, PIECE), goes_on), len(pieces)) + (sizes > 0)
        return counts / np.maximum(sizes, 1)[:, None]


def learn_languages(labelled: DataFrame, excerpts: int = EXCERPTS, excerpt_chars: int = EXCERPT_CHARS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are ignored.

    ``excerpts`` documents of each language are used, chosen by a hash of their text, with
    ``excerpt_chars`` characters from a place that the hash picks too.
    """
    place = F.xxhash64("text")
    known = labelled.where("lang is not null and text is not null").select("lang", "text", place.alias("place"))
    # Copies pass the hash test together, so distinct texts count.
    sizes = {row["lang"]: row["texts"] for row in known.groupBy("lang").agg(F.approx_count_distinct("place").alias("texts")).collect()}
    if not sizes:
        return LanguageModel([], alphabet([]), [])
    # About three times the wanted texts pass the hash test, so the window that picks the first ones is small.
    shares = {lang: min(1.0, (3 * excerpts + 30) / max(n, 1)) for lang, n in sizes.items()}
    first = Window.partitionBy("lang").orderBy("place", "excerpt")
    found: dict[str, list[str]] = {}
    while shares:
        share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
        chosen = (
            known.where(F.pmod("place", F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
            .select("lang", "place", F.lower(F.substr(
                "text", F.pmod("place", F.greatest(F.length("text") - excerpt_chars, F.lit(1))).cast("int") + 1,
                F.lit(excerpt_chars))).alias("excerpt"))
            .distinct()
        )
        rows = chosen.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= excerpts).collect()
        found |= {lang: [r["excerpt"] for r in sorted(rows, key=lambda r: r["rank"]) if r["lang"] == lang] for lang in shares}
        # Where too few passed, more are let through, in the end all.
        shares = {lang: min(1.0, 8 * rate) for lang, rate in shares.items() if rate < 1 and len(found[lang]) < excerpts}
    languages = sorted(sizes)
    texts = [np.frombuffer(" ".join(found[lang]).encode(), np.uint8) for lang in languages]
    letters = alphabet(texts)
    width = int(letters.max()) + 2
    return LanguageModel(languages, letters, [
        automaton(spell(text, np.array([0, len(text)]), letters)[0], width) for text in texts])


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document's whole text.

    The language needing fewest phrases per character wins; of equals, the first in
    alphabetical order.  ``score`` (0 to 1) is its part of the sum of all languages' inverse
    phrase rates.  A null text, one without letters, and any text for a model without languages
    give ``und`` and 0.  Repeated rows are judged each; an empty table gives no rows.
    """
    shared = Shared(documents.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        model, names, scores = shared.value, [], []
        for data, offsets in chunks(texts):
            if model.languages:
                ease = 1 / np.maximum(model.phrases(data, offsets), 1e-9)
                best = ease.argmax(axis=1)
                names.extend(model.languages[i] for i in best.tolist())
                scores.append(ease.max(axis=1) / ease.sum(axis=1))
            else:
                names.extend(["und"] * (len(offsets) - 1))
                scores.append(np.zeros(len(offsets) - 1))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.empty(0)]))], ["lang_pred", "score"])

    wordless = ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        documents.select("doc_id", wordless.alias("wordless"), predict(F.lower("text")).alias("found"))
        .select("doc_id", F.when(F.col("wordless"), "und").otherwise(F.col("found.lang_pred")).alias("lang_pred"),
                F.when(F.col("wordless"), 0.0).otherwise(F.col("found.score")).alias("score"))
    )
