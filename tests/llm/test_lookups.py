"""Vector search, address rules and shard placement against plain restatements."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframes.llm import shard_table, url_rules, vector_search


def test_top_k_equals_all_products(spark):
    random = np.random.RandomState(3)
    vectors = random.normal(size=(300, 8)) * random.choice([0.2, 1, 30], size=(300, 1))
    vectors[20:60] = vectors[20]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    rows += [(300, None, 1), (301, [1.0, None] * 4, 1), (302, [float("nan")] * 8, 1), (350, [0.0] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score int")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score)
           for r in vector_search.top_k(table, F.col("id") % 10 == 0).collect()}
    ids = np.array([*range(300), 350])
    whole = np.floor(256 * np.vstack([vectors, np.zeros(8)])).astype(np.int64)
    expected = {}
    for at in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[at]
        best = [i for i in np.lexsort((ids, -scores)) if i != at][:5]
        expected |= {(int(ids[at]), rank + 1): (int(ids[i]), int(scores[i])) for rank, i in enumerate(best)}
    assert got == expected


def test_longest_rule_wins_for_hosts_and_subdomains(spark):
    urls = {"http://a.example.net/en/x": "example.net/en/", "https://EXAMPLE.net/de": "net/", "http://net": None,
            "http://notexample.net/en/": "net/", "x://www.example.com/de/?q": "example.com/de/", "http://b.org/fr/#t": "org/fr/",
            "http://b.org/f": None, "no address": None, "": None, None: None, "http://example.com.de/": None}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = url_rules.judge_addresses(pages.union(pages), url_rules.rule_table(spark)).collect()
    assert len(found) == 2 * len(urls)
    assert {r.page_id: r.rule for r in found} == dict(enumerate(urls.values()))
    assert {r.rule: r.verdict for r in found} == {None: "allow", "net/": "block", "example.net/en/": "allow",
                                                  "example.com/de/": "block", "org/fr/": "allow"}


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    slots = shard_table.fill_slots(names, 2003)
    sizes = collections.Counter(slots)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    fewer = shard_table.fill_slots(names[:-1], 2003)
    assert sum(a != b for a, b in zip(slots, fewer) if a != 9) < 0.15 * 2003
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "key bigint, text string")
    placed = shard_table.place_on_shards(rows, "key").collect()
    assert len(placed) == 4 and len({r.shard for r in placed if r.key == 1}) == 1


def test_written_shards_hold_whole_rows(spark, tmp_path):
    rows = spark.range(500).selectExpr("id AS doc_id", "concat('text ', id) AS text", "id % 7 AS other")
    placed = shard_table.place_on_shards(rows, "doc_id", ("a", "b", "c"))
    shard_table.write_shards(placed, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards")).select(placed.columns)
    assert sorted(stored.collect()) == sorted(placed.collect())
    assert {p.name for p in (tmp_path / "shards").iterdir() if p.is_dir()} == {"shard=a", "shard=b", "shard=c"}


def test_very_long_vectors_take_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0**33, 5.0]), (2, [3.0, 1.0]), (3, [float("inf"), 1.0]), (4, [-(2.0**33), 0.5])]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") == 0, 3)
    assert [tuple(r)[1:] for r in found.orderBy("rank").collect()] == [
        (1, 1, 2**49), (2, 2, 3 * 2**16), (3, 4, -(2**49))]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") == 1, 3).collect()
