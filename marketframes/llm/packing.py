"""Pack tokenized examples into training sequences under several limits at once.

An example asks for tokens, one segment and loss-bearing tokens; a sequence
offers a fixed amount of each.  The open sequence takes the waiting example
whose demands point most in the direction of what it has left (the largest dot
product), so scarce room goes to those that need it.  When no whole example
fits, one is cut to fill the gap.  Every task packs the rows it reads, with a
bounded number of examples waiting, so no data is shuffled.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import limit_batches
from .prefix_bpe import prefix_encoder

#: How texts split before byte pairs merge: contractions, letters, digits, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
#: Runs of white space from this length on overflow the stack of the tokenizer library somewhere.
LONG_GAP = 100_000
SEPARATOR = 0
WAITING = 256
PIECE = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()),
                   ("doc_tokens", pa.int64()), ("loss_tokens", pa.int64()), ("sequence_id", pa.int64()),
                   ("offset", pa.int64())])


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""
    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@functools.lru_cache(maxsize=2)
def byte_pair_encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of 50,257 ids in ``folder``."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def byte_pair_ids(text: str, folder: str, special: bool = False) -> np.ndarray:
    """The ids of a whole text; with ``special``, a written end-of-text token counts as such.

    The library fails on very long runs of white space, so texts with such a run
    are encoded prefix by prefix, which gives the same ids.
    """
    if len(text) < LONG_GAP or not re.search(rf"\s{{{LONG_GAP}}}", text):
        encoding = byte_pair_encoding(folder)
        return encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
    encoder, ids = prefix_encoder(folder, "byte_bpe_50k"), []
    (name, number), = END_OF_TEXT.items()
    for part in text.split(name) if special else [text]:
        ids += [np.array([number], np.uint32), np.frombuffer(encoder.encode(part), np.uint32)]
    return np.concatenate(ids[1:])


@dataclass
class Example:
    """A tokenized example: loss falls on the tokens from ``loss_from`` on; ``start`` is what has been cut off."""
    key: object
    ids: np.ndarray
    loss_from: int = 0
    start: int = 0

    def loss(self, length: int) -> int:
        end = self.start + length
        return end - min(max(self.start, self.loss_from), end)


@dataclass
class Packer:
    """Fills one sequence at a time from a bounded set of waiting examples."""
    limits: Limits
    first_sequence: int
    waiting: list[Example] = field(default_factory=list)
    demands: np.ndarray = field(default_factory=lambda: np.zeros((WAITING, 3)))
    pieces: list[tuple[Example, int, int]] = field(default_factory=list)
    sequences: int = 0

    def __post_init__(self) -> None:
        self.size = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], dtype=float)
        self.left = self.size.copy()

    def add(self, example: Example) -> Iterator[tuple]:
        self.waiting.append(example)
        self._measure(len(self.waiting) - 1)
        while len(self.waiting) >= WAITING:
            yield from self._place()

    def finish(self) -> Iterator[tuple]:
        while self.waiting:
            yield from self._place()
        yield from self._close()

    def _measure(self, at: int) -> None:
        rest = len(self.waiting[at].ids) - self.waiting[at].start
        self.demands[at] = rest, 1, self.waiting[at].loss(rest)

    def _place(self) -> Iterator[tuple]:
        """Put one example, or as much of one as fits, into the open sequence."""
        demands = self.demands[:len(self.waiting)]
        match = demands @ (self.left / self.size ** 2)
        fits = (demands <= self.left).all(axis=1)
        at = int(np.argmax(np.where(fits, match, -1.0) if fits.any() else match))
        example = self.waiting[at]
        length = int(min(demands[at, 0], self.left[0]))
        lossless = max(example.loss_from - example.start, 0)
        length = min(length, lossless + int(self.left[2]))
        if length:
            self.pieces.append((example, example.start, length))
            self.left -= (length, 1, example.loss(length))
            example.start += length
            if example.start == len(example.ids):
                last = self.waiting.pop()
                if at < len(self.waiting):
                    self.waiting[at] = last
                    self._measure(at)
            else:
                self._measure(at)
        if not length or self.left[0] == 0 or self.left[1] == 0:
            yield from self._close()

    def _close(self) -> Iterator[tuple]:
        """Emit the open sequence; one that is not full is cut into lengths that are powers of two."""
        filled = int(self.limits.tokens - self.left[0])
        ends = [filled]
        if filled != self.limits.tokens:
            ends = list(np.cumsum([1 << bit for bit in range(filled.bit_length() - 1, -1, -1) if filled >> bit & 1]))
        room, offset = (ends[0] if ends else 0), 0
        for example, start, length in self.pieces:
            while length:
                part = min(length, room)
                own = Example(example.key, example.ids, example.loss_from, start)
                yield (example.key, start, part, example.ids[start:start + part].tobytes(), len(example.ids),
                       own.loss(part), self.first_sequence + self.sequences, offset)
                start, length, room, offset = start + part, length - part, room - part, offset + part
                if not room:
                    ends = ends[1:] if len(ends) == 1 else [end - ends[0] for end in ends[1:]]
                    room, offset = (ends[0] if ends else 0), 0
                    self.sequences += 1
        self.pieces, self.left = [], self.size.copy()


def pack_examples(examples: DataFrame, key: Column, text: Column, prompt: Column | None = None,
                  limits: Limits = Limits(), tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``prompt`` + ``text`` of every row, each followed by the separator id 0.

    Only the text and its separator bear loss.  A null prompt or text is empty,
    so such a row still has its separator.  Returns one row per piece: ``key``,
    ``start`` (ids of the example before it), ``length``, ``token_ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``loss_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.  Sequences are full, or a
    power of two long, unless another limit than tokens closes them.  Rows may
    repeat; each is packed.  ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    limit_batches(examples.sparkSession)
    rows = examples.select(key.alias("key"), F.coalesce(text, F.lit("")).alias("text"),
                           F.coalesce(F.lit("") if prompt is None else prompt, F.lit("")).alias("prompt"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = functools.partial(byte_pair_ids, folder=tokenizer_dir or os.environ["TOKENIZER_DIR"], special=True)
        packer, key_type, out = Packer(limits, TaskContext.get().partitionId() << 36), None, []

        def batch(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces))
            arrays = [pa.array(columns[0], key_type), *[pa.array(c, f.type) for c, f in zip(columns[1:], PIECE)]]
            return pa.RecordBatch.from_arrays(arrays, ["key", *PIECE.names])

        for rows in batches:
            key_type = rows.column("key").type
            for name, body, lead in zip(rows.column("key").to_pylist(), rows.column("text"), rows.column("prompt")):
                head = encode(lead.as_py()) if len(lead.as_py()) else np.zeros(0, np.uint32)
                ids = np.concatenate((head, encode(body.as_py()), [SEPARATOR])).astype("<u4")
                out += packer.add(Example(name, ids, len(head)))
                if len(out) >= 4096:
                    yield batch(out)
                    out = []
        out += packer.finish()
        if out:
            yield batch(out)

    return rows.mapInArrow(pack, f"key {rows.schema['key'].dataType.simpleString()}, start bigint, length bigint, "
                                 "token_ids binary, doc_tokens bigint, loss_tokens bigint, sequence_id bigint, "
                                 "offset bigint")


def packed_documents(docs: DataFrame) -> DataFrame:
    """Whole documents in packed sequences, every token bearing loss; the pieces of ``pack_examples`` by ``doc_id``."""
    return pack_examples(docs, docs["doc_id"], docs["text"]).withColumnRenamed("key", "doc_id")


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Where all documents lie in sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text")
    return packed_documents(docs).select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                                         "doc_tokens", "sequence_id", "offset")
