"""Byte-pair encoding of whole texts by dynamic programming over prefixes.

Every prefix of a word has exactly one encoding, and its last token is the only token that
ends there and is compatible with the last token of the prefix before it.  An automaton over
the vocabulary finds the tokens that end at each place, a walk through the merges of two
neighbours tells whether they are compatible, and back-pointers then give the ids.  The time
is linear in the length of a word, also where merging pair by pair would not be.

Vocabularies are files of the ``tokenizers`` library with lower-casing, byte-level symbols
and an end-of-word mark.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from reelmetrics.llm.shared import Shared

#: Strings a worker remembers, half of them used lately, and the characters of the longest; bounds its memory.
REMEMBERED_WORDS, REMEMBERED_CHARS = 400_000, 64
#: Pairs of neighbouring tokens a worker remembers.
REMEMBERED_PAIRS = 1_000_000
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_END = "\n"
_NEVER = 1 << 60
_NO_IDS = np.empty(0, np.int32)
#: Texts turned into Python objects together; bounds what a worker holds beside its input and output.
_TEXTS_AT_ONCE = 256


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (chr(256 + i) for i in range(256))
    return [chr(b) if b in plain else next(others) for b in range(256)]


class WordEncoder(dict):
    """Ids (little-endian 32-bit) of white-space-free strings, computed when first asked for."""

    def __init__(self, tokens: dict[str, int], merges: list[tuple[str, str]]):
        super().__init__()
        self.tokens, self.merges = tokens, merges
        self.older: dict[str, bytes] = {}

    def __reduce__(self):
        return WordEncoder, (self.tokens, self.merges)

    @cached_property
    def rules(self) -> dict[tuple[int, int], int]:
        """The rank of each merge by its two tokens."""
        return {(self.tokens[a], self.tokens[b]): i for i, (a, b) in enumerate(self.merges)}

    @cached_property
    def made(self) -> dict[int, tuple[int, int, int]]:
        """Of each merged token: its rank and its two parts."""
        return {self.tokens[a + b]: (i, self.tokens[a], self.tokens[b]) for i, (a, b) in enumerate(self.merges)}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for text, token in self.tokens.items():
            text = text.removesuffix("</w>") + _END if text.endswith("</w>") else text
            # A token that its own text doesn't encode to never occurs.
            if token not in self.made or self.crossing(*self.made[token][1:]) == self.made[token][1:]:
                found.add_word(text, (token, len(text)))
        found.make_automaton()
        return found

    @cached_property
    def compatible(self) -> dict[tuple[int, int], bool]:
        return {}

    @cached_property
    def symbols(self) -> list[str]:
        return byte_symbols()

    def edge(self, token: int, part: int) -> list[tuple[int, int]]:
        """The tokens that stand at one end of ``token`` while it is built, each with the rank that ends it."""
        stages, ends = [], _NEVER
        while token in self.made:
            stages.append((token, ends))
            ends, token = self.made[token][0], self.made[token][part]
        stages.append((token, ends))
        return stages[::-1]

    def crossing(self, a: int, b: int) -> tuple[int, int] | None:
        """The first merge across the border of two neighbouring tokens while both are built, if any."""
        left, right = self.edge(a, 2), self.edge(b, 1)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            rank = self.rules.get((x, y), _NEVER)
            # Of equal pairs that overlap, the leftmost merges.
            if rank < x_ends and rank <= y_ends and rank < _NEVER:
                return x, y
            if x_ends == y_ends == _NEVER:
                return None
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        plain = word.isascii() and word.isalnum()
        text = (word if plain else "".join(map(self.symbols.__getitem__, word.encode()))) + _END
        compatible = self.compatible
        # For each end of a prefix: the last token of its encoding, and where that token starts.
        last, starts = [-1] * len(text), [0] * len(text)
        for end, (token, length) in self.automaton.iter(text):
            if last[end] >= 0:
                continue
            start = end - length
            if start >= 0:
                pair = last[start], token
                if pair[0] < 0:
                    continue
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) >= REMEMBERED_PAIRS:
                        compatible.clear()
                    fits = compatible[pair] = self.crossing(*pair) is None
                if not fits:
                    continue
            last[end], starts[end] = token, start
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(last[end])
            end = starts[end]
        return ids[::-1]

    def __missing__(self, chunk: str) -> bytes:
        found = self.older.get(chunk)
        if found is None:
            words = _WORD.findall(chunk)
            if len(words) > 1:  # a word is encoded once, whatever punctuation follows it
                found = b"".join([self[word] for word in words])
            else:
                ids = self.encode_word(chunk)
                found = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) > REMEMBERED_CHARS:  # whole sentences, in writing without spaces
            return found
        if len(self) >= REMEMBERED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[chunk] = found
        return found


class Tokenizer:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.words = WordEncoder(model["vocab"], [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]])
        self.names = {i: text for text, i in (*model["vocab"].items(), *self.special.items())}
        self.is_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else r"(?!)()")

    def encode(self, text: str) -> bytes:
        """The ids of a text, little-endian 32-bit; special tokens in it keep their own ids."""
        parts = []
        for i, piece in enumerate(self.is_special.split(text)):
            if i % 2:
                parts.append(np.array([self.special[piece]], "<u4").tobytes())
                continue
            # Python's lower() has a rule for a sigma at the end of a word, and its split() takes four controls for space.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            pieces = piece.split() if not _CONTROLS.search(piece) else regex.split(r"\s+", piece)
            parts.extend(map(self.words.__getitem__, pieces))
        return b"".join(parts)

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary has no decoder of its own: tokens are written as they are, with spaces between."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


_CONTROLS = re.compile("[\x1c-\x1f]")


def _id_lists(ids: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4")))


class BpeColumns:
    """Column expressions that encode and decode with the vocabulary in ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = Shared(spark, Tokenizer(path))

    def encode(self, text: Column | str) -> Column:
        """The ids of a text; a null text counts as empty."""
        shared = self._shared

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return _id_lists([shared.value.encode(t.as_py() or "") for t in texts])

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that ids stand for; null ids count as none."""
        shared = self._shared

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return pa.array([shared.value.decode(i.values.to_numpy() if i.is_valid else _NO_IDS) for i in ids], pa.string())

        return decode(ids)


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of every document's whole text.

    A null or empty text has no ids.  Repeated rows are encoded each; an empty table gives no rows.
    """
    bpe = BpeColumns(documents.sparkSession, tokenizer_file)
    return documents.select("doc_id", bpe.encode("text").alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


def encode_and_decode(documents: DataFrame, tokenizer_file: str, packed: bool = False) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and the text that the ids are ``decoded`` to, of every document.

    ``packed`` ids are binary, 4 bytes each with the lowest first, instead of an array.  Null, empty
    and repeated rows are treated as by ``encode_documents``.
    """
    shared = Shared(documents.sparkSession, Tokenizer(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                rows = batch.slice(first, _TEXTS_AT_ONCE)
                ids = [shared.value.encode(t.as_py() or "") for t in rows["text"]]
                decoded = [shared.value.decode(np.frombuffer(i, "<u4")) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(ids, pa.binary()) if packed else _id_lists(ids),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "n_tokens", "decoded"])

    rows = documents.select("doc_id", "text")
    ids = BinaryType() if packed else ArrayType(IntegerType())
    return rows.mapInArrow(run, StructType([rows.schema["doc_id"]]).add("ids", ids).add("n_tokens", "long").add("decoded", "string"))


def report_round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return encode_and_decode(documents, tokenizer_file, packed=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
