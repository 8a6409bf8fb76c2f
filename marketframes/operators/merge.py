"""Keyed merges of a batch into a table, as DataFrame functions.

Each function takes the current table contents and a batch and returns the
new contents; ``sources.tables`` writes them back, rewriting only the
partitions the batch touched.  Row order inside a batch is explicit: the
caller names sequence columns (for landed feeds ``landed_at, batch_id,
line_no``), so "the last duplicate wins" does not depend on file order.

Per-key picks (first or last batch row) are grouped aggregates with
``min_by``/``max_by`` over a struct, so a key repeated many times is combined
map-side before the shuffle.  Matching uses one join on the key; a matched
column takes the batch value through ``when(matched, batch)``, never
``coalesce``, so a null in the batch overwrites a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A strict append found a key already stored or repeated in its batch."""


def require_keys(df: DataFrame, keys: Sequence[str], what: str = "batch") -> None:
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise KeyError(f"{what} lacks key column(s) {missing}")


def _pick(batch: DataFrame, keys: Sequence[str], seq: Sequence[str], columns: Sequence[str],
          first: bool = False, last: bool = True) -> DataFrame:
    """Per key, the first and/or last batch row by ``seq`` as structs ``_first``/``_last``."""
    order = F.struct(*[F.col(c) for c in seq])
    payload = F.struct(*[F.col(c) for c in columns])
    aggs = []
    if first:
        aggs.append(F.min_by(payload, order).alias("_first"))
    if last:
        aggs.append(F.max_by(payload, order).alias("_last"))
    return batch.groupBy(*keys).agg(*aggs)


def last_per_key(batch: DataFrame, keys: Sequence[str], seq: Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """The last batch row of each key (by ``seq``)."""
    columns = [c for c in (columns or batch.columns) if c not in keys and c not in seq]
    picked = _pick(batch, keys, seq, columns)
    return picked.select(*keys, *[F.col("_last")[c].alias(c) for c in columns])


def first_per_key(batch: DataFrame, keys: Sequence[str], seq: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The first batch row of each key (by ``seq``)."""
    columns = [c for c in (columns or batch.columns) if c not in keys and c not in seq]
    picked = _pick(batch, keys, seq, columns, first=True, last=False)
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in columns])


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], seq: Sequence[str],
           audit_ts: Column | None = None) -> DataFrame:
    """Insert new keys; on a match overwrite every batch column, nulls included.

    Target columns absent from the batch keep their values; batch columns
    absent from the target are added (old rows read null).  An empty batch
    leaves the target unchanged, and merging the same batch again changes
    nothing.  With ``audit_ts``, ``created_at`` is set once per key and
    ``updated_at`` moves on every merge that touches it.
    """
    require_keys(batch, keys)
    require_keys(target, keys, "target")
    values = [c for c in batch.columns if c not in keys and c not in seq]
    last = last_per_key(batch, keys, seq, values).withColumn("_matched", F.lit(True))
    t = target.alias("t")
    b = last.alias("b")
    joined = t.join(b, [F.col(f"t.{k}") == F.col(f"b.{k}") for k in keys], "full_outer")
    hit = F.col("b._matched").isNotNull()
    out = [F.when(hit, F.col(f"b.{k}")).otherwise(F.col(f"t.{k}")).alias(k) for k in keys]
    columns = list(dict.fromkeys([c for c in target.columns if c not in keys] + values))
    audit = ("created_at", "updated_at") if audit_ts is not None else ()
    for c in columns:
        if c in audit:
            continue
        if c in values and c in target.columns:
            out.append(F.when(hit, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in values:
            out.append(F.col(f"b.{c}").alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    if audit_ts is not None:
        created = (F.col("t.created_at") if "created_at" in target.columns
                   else F.lit(None).cast("timestamp"))
        updated = (F.col("t.updated_at") if "updated_at" in target.columns
                   else F.lit(None).cast("timestamp"))
        out.append(F.coalesce(created, audit_ts).alias("created_at"))
        out.append(F.when(hit, audit_ts).otherwise(updated).alias("updated_at"))
    return joined.select(*out)


def upsert_selected(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                    seq: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Merge a batch but overwrite only ``columns`` on matched keys.

    Unknown names are ignored.  A new key takes the listed columns from its
    last batch row and the others from its first batch row.
    """
    require_keys(batch, keys)
    values = [c for c in batch.columns if c not in keys and c not in seq]
    chosen = [c for c in columns if c in values]
    picked = _pick(batch, keys, seq, values, first=True, last=True).withColumn("_matched",
                                                                             F.lit(True))
    t = target.alias("t")
    b = picked.alias("b")
    joined = t.join(b, [F.col(f"t.{k}") == F.col(f"b.{k}") for k in keys], "full_outer")
    in_target = F.col("t." + keys[0]).isNotNull()
    for k in keys[1:]:
        in_target = in_target | F.col(f"t.{k}").isNotNull()
    hit = F.col("b._matched").isNotNull()
    out = [F.when(hit, F.col(f"b.{k}")).otherwise(F.col(f"t.{k}")).alias(k) for k in keys]
    for c in [c for c in target.columns if c not in keys]:
        if c in chosen:
            value = F.when(hit, F.col("b._last")[c]).otherwise(F.col(f"t.{c}"))
        elif c in values:
            value = F.when(in_target, F.col(f"t.{c}")).otherwise(F.col("b._first")[c])
        else:
            value = F.col(f"t.{c}")
        out.append(value.alias(c))
    return joined.select(*out)


def insert_missing(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   seq: Sequence[str]) -> DataFrame:
    """Target rows unchanged plus, for each key absent from it, its first batch row."""
    return target.unionByName(missing_rows(target, batch, keys, seq), allowMissingColumns=True)


def missing_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 seq: Sequence[str]) -> DataFrame:
    """The first batch row of each key that the target lacks."""
    require_keys(batch, keys)
    columns = [c for c in target.columns if c not in keys and c in batch.columns]
    firsts = first_per_key(batch, keys, seq, columns)
    return firsts.join(target.select(*keys), list(keys), "left_anti")


def check_strict_append(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` naming a key repeated in the batch or already stored.

    Both checks stop at the first offending key (``limit(1)``), so a clean
    batch costs one aggregate and one semi join, and nothing is collected
    beyond one row.
    """
    require_keys(batch, keys)
    repeated = (batch.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
                .limit(1).collect())
    if repeated:
        raise DuplicateKeyError(f"key {tuple(repeated[0])} repeats within the batch")
    stored = batch.select(*keys).join(target.select(*keys), list(keys), "left_semi").limit(1).collect()
    if stored:
        raise DuplicateKeyError(f"key {tuple(stored[0])} is already in the table")


def append_strict(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target plus the batch, or ``DuplicateKeyError`` if any key collides."""
    check_strict_append(target, batch, keys)
    return target.unionByName(batch.select(*target.columns))


def replace_range(target: DataFrame, new_rows: DataFrame, freq: str, start: str, end: str,
                  date_col: str = "trade_date", freq_col: str = "freq") -> DataFrame:
    """Drop ``freq`` rows dated within ``[start, end]`` and add ``new_rows``."""
    in_range = ((F.col(freq_col) == F.lit(freq))
                & F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    kept = target.where(~in_range)
    return kept.unionByName(new_rows.select(*target.columns))


def evolve_union(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert by key where the batch may bring new columns; old rows read null in them.

    Each batch key is taken whole from the batch (one row per key).
    """
    require_keys(batch, keys)
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def merge_latest(target: DataFrame, batch: DataFrame, keys: Sequence[str], seq: Sequence[str],
                 columns: Sequence[str], landed_col: str = "landed_at") -> DataFrame:
    """Keep, per key, the row with the greatest ``seq`` among stored and batch rows.

    Both sides carry ``seq`` (the table stores its rows' landing order), so
    the result does not depend on the order in which batches arrive: a late
    or replayed file only wins where it is really the latest landing, and
    merging the same batch twice changes nothing.  ``created_at`` is the
    earliest landing of the key and ``updated_at`` the landing of the kept
    row.  One grouped ``max_by``/``min`` over the union, combined map-side.
    """
    require_keys(batch, keys)
    payload = [c for c in columns if c not in keys]
    stored = target.select(*keys, *payload, *seq, F.col("created_at").alias("_first_landed"))
    incoming = batch.select(*keys, *payload, *seq, F.col(landed_col).alias("_first_landed"))
    both = stored.unionByName(incoming)
    order = F.struct(*[F.col(c) for c in seq])
    kept = F.struct(*[F.col(c) for c in [*payload, *seq]])
    merged = both.groupBy(*keys).agg(F.max_by(kept, order).alias("_row"),
                                     F.min("_first_landed").alias("created_at"))
    return merged.select(*keys, *[F.col("_row")[c].alias(c) for c in [*payload, *seq]],
                         "created_at", F.col("_row")[landed_col].alias("updated_at"))
