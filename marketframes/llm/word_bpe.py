"""Byte-pair encoding of lower-case words, and back.

A word is an array of adjacent parts with the merge rank of each neighbouring
pair beside it.  The lowest rank is looked up by a scan, the boundary under it
deleted and the ranks on both sides renewed; words are short, so scans of a
small contiguous array beat any index.  Unusually long words use a heap.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import limit_batches

NO_MERGE = 1 << 30
LONG_WORD = 200
KNOWN_WORDS = 250_000
WORD_END = "</w>"
#: Characters at which str.split() parts words, though they are no white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {byte: chr(byte) for byte in plain}
    return letters | {byte: chr(256 + i) for i, byte in enumerate(sorted(set(range(256)) - set(plain)))}


class Recent(dict):
    """Remembers what ``make`` returned for recent keys of usual length, ``size`` to twice as many."""

    def __init__(self, make: Callable[[str], tuple[int, ...]], size: int) -> None:
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: str) -> tuple[int, ...]:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= LONG_WORD:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class WordEncoder:
    """Encodes whole texts word by word, remembering recent words and runs between white space."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        ids = model["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in model["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.tokens = {number: token for token, number in (ids | self.special).items()}
        letters = byte_letters()
        self.inner = [ids[letters[byte]] for byte in range(256)]
        self.last = [ids[letters[byte] + WORD_END] for byte in range(256)]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["model"]["merges"]]
        self.ranks = {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [ids[left + right] for left, right in pairs]
        self.words = Recent(self._word, KNOWN_WORDS)
        self.runs = Recent(self._run, KNOWN_WORDS)

    def _run(self, run: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.words.__getitem__, WORDS.findall(run))))

    def _word(self, word: str) -> tuple[int, ...]:
        data = word.encode()
        parts = [self.inner[byte] for byte in data]
        parts[-1] = self.last[data[-1]]
        return tuple(self._scan(parts) if len(parts) <= LONG_WORD else self._heap(parts))

    def _rank(self, left: int, right: int) -> int:
        return self.ranks.get((left, right), NO_MERGE)

    def _scan(self, parts: list[int]) -> list[int]:
        rank, merged = self.ranks.get, self.merged
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) != NO_MERGE:
            at = ranks.index(low)
            part = parts[at] = merged[low]
            del parts[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank((part, parts[at + 1]), NO_MERGE)
            if at:
                ranks[at - 1] = rank((parts[at - 1], part), NO_MERGE)
        return parts

    def _heap(self, parts: list[int | None]) -> list[int]:
        after = [*range(1, len(parts)), None]
        before = [None, *range(len(parts) - 1)]
        queue = [(self._rank(a, b), i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        heapq.heapify(queue)
        while queue and queue[0][0] != NO_MERGE:
            low, at, left, right = heapq.heappop(queue)
            end = after[at]
            if parts[at] != left or end is None or parts[end] != right:
                continue
            parts[at], parts[end] = self.merged[low], None
            after[at] = after[end]
            if after[at] is not None:
                before[after[at]] = at
            for a, b in ((before[at], at), (at, after[at])):
                if a is not None and b is not None:
                    heapq.heappush(queue, (self._rank(parts[a], parts[b]), a, parts[a], parts[b]))
        return [part for part in parts if part is not None]

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; the vocabulary's special tokens count as such where they are written out."""
        if "<|" not in text:
            return list(self._plain(text))
        pieces = self.specials.split(text)
        return list(chain.from_iterable([self.special[x]] if x in self.special else self._plain(x) for x in pieces))

    def _plain(self, text: str) -> chain:
        text = unicodedata.normalize("NFC", text).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}")
        text = text.lower()
        runs = [text] if SEPARATORS.search(text) else text.split()
        return chain.from_iterable(map(self.runs.__getitem__, runs))

    def decode(self, ids: list[int]) -> str:
        """The written tokens, one space between."""
        return " ".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def word_encoder(folder: str | None) -> WordEncoder:
    return WordEncoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _id_lists(flat: array, ends: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, dtype=np.int32)))


def encode_words(tokenizer_dir: str | None = None):
    """A column function: whole text to token ids (null: none).  The folder defaults to TOKENIZER_DIR."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        encoder, flat, ends = word_encoder(tokenizer_dir), array("i"), [0]
        for text in texts:
            flat.extend(encoder.encode(text.as_py() or ""))
            ends.append(len(flat))
        return _id_lists(flat, ends)
    return encode


def decode_words(tokenizer_dir: str | None = None):
    """A column function: token ids to their written tokens, one space between (null: empty)."""
    @F.arrow_udf(T.StringType())
    def decode(ids: pa.Array) -> pa.Array:
        encoder = word_encoder(tokenizer_dir)
        return pa.array([encoder.decode(own.values.to_pylist()) if own.is_valid else "" for own in ids], pa.string())
    return decode


def recode_words(tokenizer_dir: str | None = None):
    """A column function: whole text to its token ids and the text they decode to.

    The same as encoding and then decoding, without sending the ids back for it.
    """
    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def recode(texts: pa.Array) -> pa.Array:
        encoder, flat, ends, decoded = word_encoder(tokenizer_dir), array("i"), [0], []
        for text in texts:
            ids = encoder.encode(text.as_py() or "")
            flat.extend(ids)
            ends.append(len(flat))
            decoded.append(encoder.decode(ids))
        return pa.StructArray.from_arrays([_id_lists(flat, ends), pa.array(decoded, pa.string())], ["ids", "decoded"])
    return recode


def encoded_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    limit_batches(spark)
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    decoded = docs.select("doc_id", recode_words()("text").alias("coded")).select("doc_id", "coded.*")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
