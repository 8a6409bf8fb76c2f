"""Byte-level byte-pair encoding by dynamic programming over prefixes, and back.

Every prefix of a word has exactly one valid encoding, and that encoding is the
one of a shorter prefix plus one last token.  So one number for each prefix, its
last token, holds the encodings of all of them.  A token may stand last if
merging it together with the token before it leaves both as they are.

Bytes added at the end leave earlier entries untouched, and after an edit the
old entries hold again as soon as they agree over the length of a token.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import limit_batches
from .word_bpe import Recent

NO_TOKEN = -1
NO_MERGE = 1 << 30
KNOWN_WORDS = 200_000
KNOWN_PAIRS = 500_000
#: Texts of more characters are split one word at a time.
LONG_TEXT = 1 << 20
#: How texts split before bytes merge: contractions, letters, digits, signs, white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class PrefixEncoder:
    """Encodes texts by the merge ranks of ``tokens``; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        ending: dict[int, set[int]] = {byte: {1} for byte in range(256)}
        for token in ranks:
            ending[token[-1]].add(len(token))
        self.lengths = [sorted(ending[byte], reverse=True) for byte in range(256)]
        self.follows = Recent(self._follows, KNOWN_PAIRS)
        self.words = Recent(self._word, KNOWN_WORDS)

    def _follows(self, pair: tuple[int, int]) -> bool:
        """Whether merging the bytes of two tokens gives these two; the first may be none."""
        left, right = self.tokens.get(pair[0], b""), self.tokens[pair[1]]
        data, rank = left + right, self.ranks.get
        ends = [*range(len(data) + 1)]
        while True:
            ranks = [rank(data[a:b], NO_MERGE) for a, b in zip(ends, ends[2:])]
            if not ranks or (low := min(ranks)) == NO_MERGE:
                return ends == ([0, len(left), len(data)] if left else [0, len(data)])
            at = ranks.index(low) + 1
            if left and ends[at] == len(left):
                return False
            del ends[at]

    def last_tokens(self, data: bytes, last: array, stop: int) -> None:
        """Extend ``last``, the last token of each prefix of ``data``, up to the prefix of ``stop`` bytes."""
        rank, follows, lengths = self.ranks.get, self.follows, self.lengths
        for end in range(len(last), stop + 1):
            for length in lengths[data[end - 1]]:
                if length <= end:
                    token = rank(data[end - length:end])
                    if token is not None and follows[last[end - length], token]:
                        last.append(token)
                        break

    def trace(self, last: array) -> tuple[int, ...]:
        """The encoding of the longest prefix in ``last``, read from its end."""
        ids, end = [], len(last) - 1
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return tuple(reversed(ids))

    def _word(self, word: str) -> tuple[int, ...]:
        data, last = word.encode(), array("i", [NO_TOKEN])
        whole = self.ranks.get(data)
        if whole is not None and self.follows[NO_TOKEN, whole]:
            return (whole,)
        self.last_tokens(data, last, len(data))
        return self.trace(last)

    def encode(self, text: str) -> array:
        """The ids of a whole text; special tokens are plain text."""
        if len(text) < LONG_TEXT:
            words: Iterable[str] = SPLIT.findall(text)
        else:
            words = (found.group() for found in SPLIT.finditer(text))
        return array("I", chain.from_iterable(map(self.words.__getitem__, words)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class GrowingText:
    """Bytes that are encoded as one word and stay encoded while they grow or change."""

    def __init__(self, encoder: PrefixEncoder, data: bytes = b"") -> None:
        self.encoder, self.data, self.last = encoder, b"", array("i", [NO_TOKEN])
        self.append(data)

    def append(self, data: bytes) -> None:
        self.data += data
        self.encoder.last_tokens(self.data, self.last, len(self.data))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``stop``; returns how many prefixes were encoded anew."""
        old, shift = self.last, len(data) - (stop - start)
        self.data = self.data[:start] + data + self.data[stop:]
        self.last = old[:start + 1]
        agree, end = 0, start
        while end < len(self.data) and agree < self.encoder.longest:
            end += 1
            self.encoder.last_tokens(self.data, self.last, end)
            same = end > start + len(data) and self.last[end] == old[end - shift]
            agree = agree + 1 if same else 0
        self.last += old[end - shift + 1:]
        return end - start

    def ids(self) -> tuple[int, ...]:
        """The encoding of all bytes."""
        return self.encoder.trace(self.last)


@functools.lru_cache(maxsize=2)
def prefix_encoder(folder: str | None = None, name: str = "byte_bpe_multi_50k") -> PrefixEncoder:
    """The encoder for the rank file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"), "rb") as lines:
        return PrefixEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_bytes(tokenizer_dir: str | None = None):
    """A column function: whole text to token ids (null: none)."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, flat, ends = prefix_encoder(tokenizer_dir), array("I"), [0]
        for text in texts:
            flat.extend(encoder.encode(text.as_py() or ""))
            ends.append(len(flat))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, dtype=np.int32)))
    return encode


def decode_bytes(tokenizer_dir: str | None = None):
    """A column function: token ids to the bytes they stand for (null: none)."""
    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        encoder = prefix_encoder(tokenizer_dir)
        return pa.array([encoder.decode(own.as_py() or ()) for own in ids], pa.binary())
    return decode


def recode_bytes(tokenizer_dir: str | None = None):
    """A column function: whole text to its ids (little-endian, 32 bits each) and the bytes they decode to.

    The same as encoding and then decoding, in one pass and with ids ready to be stored.
    """
    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def recode(texts: pa.Array) -> pa.Array:
        encoder, packed, decoded = prefix_encoder(tokenizer_dir), [], []
        for text in texts:
            ids = encoder.encode(text.as_py() or "")
            packed.append(np.frombuffer(ids, dtype=np.uint32).astype("<u4").tobytes())
            decoded.append(encoder.decode(ids))
        return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(decoded, pa.binary())],
                                          ["ids", "decoded"])
    return recode


def recoded_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    limit_batches(spark)
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    coded = docs.select("doc_id", recode_bytes()("text").alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
