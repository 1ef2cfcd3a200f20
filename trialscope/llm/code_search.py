"""Exact nearest neighbours of binary codes by multi-index hashing with growing radii.

A code is cut into four segments. If two codes differ in at most 4r + 3 bits, some segment differs
in at most r. So the rows that a query meets by probing every segment up to radius r include all
within 4r + 3 bits, and a query with k such neighbours is finished; the others go on with r + 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.text import read_table
from trialscope.sources.storage import cut_lineage

BITS, SEGMENTS = 64, 4
WIDTH = BITS // SEGMENTS
NEIGHBOURS = 10


def with_code(rows: DataFrame, vector: str = "embedding", name: str = "code") -> DataFrame:
    """``rows`` with a 64-bit code of random hyperplane sides; null for vectors without a direction."""

    @F.pandas_udf("long")
    def code(vectors: pd.Series) -> pd.Series:
        planes, out = {}, []
        for v in vectors:
            x = np.zeros(0) if v is None else np.asarray(v, dtype=float)
            if not len(x) or not np.isfinite(x).all() or not x.any():
                out.append(None)
                continue
            if len(x) not in planes:
                planes[len(x)] = np.random.default_rng(11).standard_normal((len(x), BITS))
            out.append(int(np.packbits(x @ planes[len(x)] > 0).view(">i8")[0]))
        return pd.Series(out, dtype="Int64")

    return rows.withColumn(name, code(F.col(vector)))


def _segment(code, i: int):
    return F.shiftrightunsigned(code, WIDTH * i).bitwiseAND(F.lit((1 << WIDTH) - 1))


def nearest_codes(queries: DataFrame, rows: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, id, distance``: the k rows nearest to each query, other than itself.

    Both inputs hold ``id, code``; null codes take no part. Ties go to the smaller id. Rows with one
    code are one entry of the index, with the k + 1 smallest ids, which is all that any result can
    need. A query has fewer than k results only where there are no more rows.
    """
    spark = rows.sparkSession
    order = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    index = rows.where("code is not null").select("id", "code").withColumn("n", order).where(F.col("n") <= k + 1)
    index = cut_lineage(index.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    queries = cut_lineage(queries.where("code is not null").select(F.col("id").alias("query_id"), "code"))
    segments = F.posexplode(F.array(*[_segment(F.col("code"), i) for i in range(SEGMENTS)])).alias("segment", "key")
    entries = cut_lineage(index.select("code", F.size("ids").alias("members"), segments))
    open_codes, pairs, most = queries.select("code").distinct(), None, index.agg(F.sum(F.size("ids"))).first()[0] or 0
    for radius in range(WIDTH + 1):
        flips = [m for m in range(1 << WIDTH) if m.bit_count() <= radius]
        masks = F.broadcast(spark.createDataFrame([(flips,)], "flips array<long>"))
        probes = open_codes.select(F.col("code").alias("query"), segments).crossJoin(masks)
        probes = probes.select("query", "segment", F.explode("flips").alias("flip"), "key").select("query", "segment", F.col("key").bitwiseXOR(F.col("flip")).alias("key"))
        differing = F.col("query").bitwiseXOR(F.col("code"))
        # a pair counts at the first segment within the radius
        first = F.lit(True)
        for i in range(SEGMENTS - 1):
            first = first & ((F.col("e.segment") <= i) | (F.bit_count(_segment(differing, i)) > radius))
        same = (F.col("p.segment") == F.col("e.segment")) & (F.col("p.key") == F.col("e.key"))
        near = F.bit_count(differing) <= SEGMENTS * radius + SEGMENTS - 1
        met = probes.alias("p").join(entries.alias("e"), same & near & first).select("query", "code", "members", F.bit_count(differing).alias("distance"))
        met = cut_lineage(met)
        enough = F.sum("members") >= min(k + 1, most)
        done = met.groupBy("query").agg(enough.alias("done")).where("done").select("query")
        finished = met.join(done, "query", "left_semi")
        pairs = finished if pairs is None else pairs.unionByName(finished)
        open_codes = cut_lineage(open_codes.join(done, open_codes["code"] == done["query"], "left_anti"))
        if open_codes.isEmpty():
            break
    found = queries.join(pairs.withColumnRenamed("code", "other"), F.col("code") == F.col("query"))
    found = found.join(index.withColumnRenamed("code", "other"), "other").select("query_id", "distance", F.explode("ids").alias("id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    found = found.where(F.col("id") != F.col("query_id")).withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select("query_id", F.col("rank").cast("long").alias("rank"), "id", F.col("distance").cast("long").alias("distance"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows nearest to every 50th vector id, by Hamming distance of their codes."""
    rows = cut_lineage(with_code(read_table(spark, folder, "embeddings")).select(F.col("vec_id").alias("id"), "code"))
    return nearest_codes(rows.where(F.col("id") % 50 == 0), rows)
