"""Connected components against a brute-force search, with nodes that hold most links."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from trialscope.llm.components import beside_smallest, connected_components


def roots(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for node in sorted(near):
        ahead = [] if node in out else [node]
        while ahead:
            at = ahead.pop()
            if at not in out:
                out[at] = node
                ahead += near[at]
    return out


@pytest.mark.parametrize("centre", [0, 5_000, 10_000])
def test_components_match_brute_force_around_a_hub(spark, centre):
    rng = random.Random(centre)
    links = [(centre, n) for n in range(1, 10_000, 4) if n != centre] + [(n, n + 1) for n in range(20_000, 20_040)]
    links += [(rng.randrange(30_000, 32_000), rng.randrange(30_000, 32_000)) for _ in range(900)]
    links = [(a, b) for a, b in links if a != b]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links + links[:50], "src long, dst long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["root"] for r in found} == roots(links)


def test_links_of_a_hub_stay_apart(spark):
    edges = spark.range(0, 40_000, 1, 8).select(F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id")).alias("src"), (F.col("id") + 10).alias("dst"))
    rows = beside_smallest(edges, 40_000).where("src = 7")
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 36_000 and max(sizes) < 9_000
    assert rows.where("m <> 7").isEmpty()
