"""Request-code filters agree with the labels they stand for, odd codes included."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from marketframes.functions.codes import adjust_label, freq_label
from marketframes.operators.bars import raw_code_filter

PERIODS = ["daily", "weekly", "monthly", "d", "", None, "Weekly"]
ADJUSTS = ["qfq", "hfq", "", "xyz", None, " qfq"]


def test_raw_code_filter_matches_labels(spark):
    rows = list(itertools.product(PERIODS, ADJUSTS))
    df = spark.createDataFrame(rows, "period string, adjust string")
    labelled = df.select("period", "adjust", freq_label("period").alias("f"),
                         adjust_label("adjust").alias("a"))
    for freq in ("daily", "weekly", "monthly", "yearly", None):
        for adjust in ("qfq", "hfq", "none", "other", None):
            want = F.lit(True)
            if freq is not None:
                want &= F.col("f") == freq
            if adjust is not None:
                want &= F.col("a") == adjust
            got = labelled.select(raw_code_filter(freq, adjust).alias("got"),
                                  want.alias("want")).collect()
            assert all(bool(r.got) == bool(r.want) for r in got), (freq, adjust)
