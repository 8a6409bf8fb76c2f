"""Stable placement of rows on shards through a permutation-filled lookup table.

Every shard ranks all slots of a prime-sized table in an order of its own, and
shards take turns claiming their best free slot.  All shards end up with almost
equally many slots, and when a shard comes or goes few other slots change hands.
A row's key hashes to a slot, and the broadcast table names its shard.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime of over a hundred slots a shard keeps shares within about a percent.
SLOTS = 16_381
SHARDS = tuple(f"shard-{number:03d}" for number in range(64))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of each slot's owner.

    ``slots`` must be prime, so that every step from any start visits all slots.
    """
    if not shards or slots < len(shards) or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime no smaller than the number of shards, of which there is one at least")
    marks = [hashlib.blake2b(shard.encode(), digest_size=16).digest() for shard in shards]
    place = [int.from_bytes(mark[:8], "big") % slots for mark in marks]
    step = [int.from_bytes(mark[8:], "big") % (slots - 1) + 1 for mark in marks]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
    return owner


def place_on_shards(rows: DataFrame, key_column: str, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to ``rows``; equal keys share a shard, and null keys count as equal.

    The table holds ``slots`` rows whatever the input, which is why it is broadcast.
    """
    owners = ",".join(map(str, fill_slots(shards, slots)))
    names = F.array(*map(F.lit, shards))
    table = (rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
             .select(F.col("slot").cast("long"), F.get(names, F.col("owner").cast("int")).alias("shard")))
    slot = F.pmod(F.xxhash64(key_column), F.lit(slots))
    return rows.withColumn("slot", slot).join(F.broadcast(table), "slot")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed rows as Parquet, one folder a shard; large shards get several files."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id")
    return place_on_shards(docs, "doc_id").select("doc_id", "slot", "shard")
