"""Recursive indicators of every stock, kept up to date as bars land.

The stream keeps each symbol's backward-adjusted daily bars in Spark's state
store, one entry a calendar year, and beside each year the running indicators
after its last bar.  A new bar therefore reads and computes one year.  A bar that
lands late, or again with other values, makes its symbol go on from the end of the
year before it, so all later values are as if it had always been there.

Changed values are appended to a folder of Parquet files with a version that grows
by symbol; ``read_indicators`` takes the newest of each day.  State and files both
follow the stream's checkpoint: after a restart, or when a batch is run again, no
bar is lost or counted twice, and files delivered twice change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ..functions.codes import nan_to_null
from ..operators.bars import LANDING_ORDER, label_feed, latest_per_key, select_series, with_real_dates
from ..operators.running_indicators import OUTPUTS, RunningIndicators
from ..sources.feeds import FEED_SCHEMAS

PRICES = ("open", "high", "low", "close", "volume")
#: The bars of one year, column by column; days count from 1970-01-01.
YEAR_OF_BARS = ", ".join(["day array<int>", *[f"{c} array<bigint>" for c in LANDING_ORDER],
                          *[f"{c} array<double>" for c in PRICES]])
CHANGES = ", ".join(["symbol string", "day int", "version bigint", *[f"{c} double" for c in OUTPUTS]])
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def series_rows(feed: DataFrame) -> DataFrame:
    """Landed daily backward-adjusted bars with real dates, all columns but the symbol as numbers."""
    rows = select_series(label_feed(with_real_dates(feed)))
    landing = {"landed_at": F.unix_micros("landed_at"), "batch_id": F.col("batch_id"), "line_no": F.col("line_no")}
    return rows.select("symbol", F.year("trade_date").alias("year"), F.unix_date("trade_date").alias("day"),
                       *[F.coalesce(landing[c], F.lit(-1)).alias(c) for c in LANDING_ORDER],
                       *[nan_to_null(F.col(c).cast("double")).alias(c) for c in PRICES])


class IndicatorKeeper(StatefulProcessor):
    """Merges a symbol's landed bars into its years and emits the days whose indicators changed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.bars = handle.getMapState("bars", "year int", YEAR_OF_BARS)
        self.ends = handle.getMapState("ends", "year int", "indicators string")
        self.version = handle.getValueState("version", "version bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        landed: dict[int, dict[int, tuple]] = {}
        for frame in rows:
            columns = [frame[c].tolist() for c in ("year", "day", *LANDING_ORDER, *PRICES)]
            for year, day, *bar in zip(*columns):
                days = landed.setdefault(int(year), {})
                if day not in days or days[day][:3] < tuple(bar[:3]):
                    days[day] = tuple(bar)
        known = {year for year, in self.ends.keys()}
        before = max((year for year in known if year < min(landed)), default=None)
        end = self.ends.getValue((before,))[0] if before is not None else None
        changes, changed = [], False
        for year in sorted(landed.keys() | {year for year in known if year > min(landed)}):
            if not changed and year not in landed:
                end = self.ends.getValue((year,))[0]
                continue
            bars = self._stored(year) if year in known else {}
            since = min(bars, default=0) if changed else None
            newer = {day: bar for day, bar in landed.get(year, {}).items() if day not in bars or bars[day][:3] < bar[:3]}
            if newer:
                differ = [day for day, bar in newer.items()
                          if day not in bars or not np.array_equal(bars[day][3:], bar[3:], equal_nan=True)]
                bars.update(newer)
                self._store(year, bars)
                since = min(bars) if changed else min(differ, default=None)
            if since is None:
                end = self.ends.getValue((year,))[0]
                continue
            changed = True
            running = RunningIndicators(end)
            for day in sorted(bars):
                values = running.add(*bars[day][3:])
                if day >= since:
                    changes.append((day, *values))
            end = running.saved()
            self.ends.updateValue((year,), (end,))
        if changes:
            version = (self.version.get()[0] if self.version.exists() else 0) + 1
            self.version.update((version,))
            out = pd.DataFrame(changes, columns=["day", *OUTPUTS])
            out.insert(0, "symbol", key[0])
            out.insert(2, "version", version)
            yield out

    def _stored(self, year: int) -> dict[int, tuple]:
        days, *columns = self.bars.getValue((year,))
        return dict(zip(days, zip(*columns)))

    def _store(self, year: int, bars: dict[int, tuple]) -> None:
        self.bars.updateValue((year,), (list(bars), *map(list, zip(*bars.values()))))

    def close(self) -> None:
        pass


def start_indicator_refresh(spark: SparkSession, landing_dir: str, target: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from the bar files in ``landing_dir`` into the folder ``target``.

    ``available_now`` takes in all files present and stops; otherwise the stream
    runs on, by ``processing_time``.  ``checkpoint_dir`` holds the state and must lie
    on shared storage.  The session's state store is set to RocksDB, which keeps
    state on disk.  The first start fixes the number of state partitions: it is the
    session's number of shuffle partitions then.
    """
    spark.conf.set(STORE, ROCKS)
    reader = spark.readStream.schema(FEED_SCHEMAS["stock_bar_feed"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changes = (series_rows(reader.parquet(landing_dir)).groupBy("symbol")
               .transformWithStateInPandas(IndicatorKeeper(), CHANGES, outputMode="Append", timeMode="None"))
    writer = changes.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else (
        writer.trigger(processingTime=processing_time) if processing_time else writer)
    return writer.start(target)


def read_indicators(spark: SparkSession, target: str) -> DataFrame:
    """One row per symbol and trading day with its newest indicators; null while they warm up or lack a price."""
    rows = spark.read.schema(CHANGES).parquet(target)
    newest = latest_per_key(rows, ("symbol", "day"), ("version",), OUTPUTS)
    return newest.select("symbol", F.date_from_unix_date("day").alias("trade_date"),
                         *[nan_to_null(c).alias(c) for c in OUTPUTS])
