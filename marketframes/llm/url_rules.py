"""Allow and block rules for web addresses, matched by a sorted sweep.

Hosts are written with their labels reversed ("com.example.www."), so a host
and all its subdomains form one interval of keys.  Addresses and the borders of
the rules' intervals are sorted together; passing a border changes the stack of
rules active from there on, and each address meets the stack at its place.
Addresses are dealt over many sweeps by hash, each with its own copy of the
borders, so a host with a large share of all pages is spread as well.
"""

from __future__ import annotations

import os
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: (host, path, verdict): fits the host and its subdomains where the path starts so.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rules as a frame of host, path and verdict."""
    rows = [F.struct(*[F.lit(x).alias(name) for x, name in zip(rule, ("host", "path", "verdict"))]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def split_address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty where there is no ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def host_key(host: Column) -> Column:
    """Labels in reverse, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def interval_borders(rules: DataFrame) -> DataFrame:
    """Where the stack of active rules changes: ``key`` and, from there on, ``stack``.

    The stack holds the longest host first and for one host the longest path.
    A rule's keys end where its last dot would be followed by a slash, the next
    character, and the enclosing rules take over again.
    """
    own = (rules.select(host_key(F.col("host")).alias("key"),
                        F.struct(F.length("host").alias("n_host"), F.length("path").alias("n_path"), "host", "path",
                                 "verdict").alias("rule")).distinct())
    labels = F.split(F.expr("substring(key, 1, length(key) - 1)"), r"\.")
    outer = (own.select("key").distinct().withColumn("labels", labels)
             .select("key", F.explode(F.transform(
                 F.sequence(F.lit(1), F.size("labels")),
                 lambda n: F.concat(F.array_join(F.slice("labels", 1, n), "."), F.lit(".")))).alias("around")))
    active = outer.join(own.withColumnRenamed("key", "around"), "around")
    stacks = active.groupBy("key").agg(
        F.sort_array(F.collect_list("rule"), asc=False).alias("inside"),
        F.sort_array(F.collect_list(F.when(F.col("around") != F.col("key"), F.col("rule"))), asc=False).alias("outside"))
    end = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    return stacks.select(F.inline(F.array(F.struct(F.col("key"), F.col("inside").alias("stack")),
                                          F.struct(end.alias("key"), F.col("outside").alias("stack")))))


def judge_addresses(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
                    default: str = "allow") -> DataFrame:
    """``host``, ``path``, ``rule`` (host and path joined; null if none fits) and ``verdict`` of every row.

    The rule with the longest host wins, then the one with the longest path.
    Addresses that no rule fits, null ones among them, get ``default``.  Every
    row is judged by itself, repeated ones too.
    """
    sweeps = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = pages.select(F.col(id_column).alias("id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"))
    host, path = split_address(F.col("url"))
    rows = (rows.withColumns({"host": host, "path": path})
            .select(F.pmod(F.xxhash64("id", "url"), F.lit(sweeps)).alias("sweep"), host_key(F.col("host")).alias("key"),
                    F.lit(True).alias("is_page"), "id", "host", "path"))
    borders = (interval_borders(rules).withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))))
               .select(F.col("sweep").cast("long"), "key", F.lit(False).alias("is_page"), "stack"))
    passed = (Window.partitionBy("sweep").orderBy("key", "is_page")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = (rows.unionByName(borders, allowMissingColumns=True)
           .withColumn("active", F.last("stack", ignorenulls=True).over(passed)).where("is_page"))
    best = F.get(F.filter("active", lambda rule: F.startswith(F.col("path"), rule["path"])), F.lit(0))
    return (met.withColumn("best", best)
            .select(F.col("id").alias(id_column), "host", "path", F.concat("best.host", "best.path").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict for the address of every web page."""
    pages = spark.read.parquet(os.path.join(root, "pages.parquet")).select("page_id", "url")
    return judge_addresses(pages, rule_table(spark))
