"""Near-duplicate vectors by an inverted multi-index.

Codebooks on the two halves of the vectors form a grid of cells. A vector looks for partners in the
cells nearest to it, in order of distance over both codebooks, until a partner in any other cell
would be less likely than the recall that is asked for allows. Every candidate is verified by its
cosine in double precision, and a link that only one of its vectors looks far enough to find counts for
both.
"""

from __future__ import annotations

from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.components import connected_components
from trialscope.llm.text import read_table, stored
from trialscope.sources.storage import cut_lineage

#: Most vectors that the codebooks are fitted on; all vectors are indexed.
SAMPLE = 20_000
#: Vectors that a cell should hold, and most words of a codebook.
CELL, MOST_WORDS = 256, 256
#: Most vectors of a cell, and most that look there, in one group; and rows compared at once.
TILE, BLOCK = 2048, 512


def unit(vector) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it has no direction or odd components."""
    if vector is None:
        return None
    x = np.array([np.nan if v is None else v for v in vector], dtype=np.float64)
    if not len(x) or not np.isfinite(x).all() or not x.any():
        return None
    x = x / np.abs(x).max()
    return x / np.linalg.norm(x)


def codebook(x: np.ndarray, words: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``words`` clusters of the rows of ``x``."""
    rng = np.random.default_rng(23)
    centres = x[rng.choice(len(x), size=min(words, len(x)), replace=False)]
    for _ in range(rounds):
        near = (x @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        for i in np.unique(near):
            centres[i] = x[near == i].mean(axis=0)
    return np.unique(centres, axis=0)


def beyond(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own centre, and how far the row is from the region of every centre."""
    squared = (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)
    own = squared.argmin(axis=1)
    apart = np.sqrt(np.maximum(((centres[:, None] - centres) ** 2).sum(axis=2), 1e-12))
    return own, np.maximum(0, (squared - squared.min(axis=1)[:, None]) / (2 * apart[own]))


def cells_within(first: np.ndarray, second: np.ndarray, reach: float) -> list[int]:
    """Grid cells whose distances over both codebooks, squared and added, stay within ``reach`` squared.

    Both lists are walked from the nearest word on, and each walk ends where the sum is too large.
    """
    rows, columns = np.argsort(first), np.argsort(second)
    near, out = second[columns] ** 2, []
    for i in rows:
        room = reach**2 - first[i] ** 2
        if room < 0:
            break
        out += [int(i) * len(second) + int(j) for j in columns[: np.searchsorted(near, room, side="right")]]
    return out


def _blocks(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Component labels of the two sides of a link matrix: the smallest row reached."""
    left = np.arange(len(links))
    while True:
        right = np.where(links, left[:, None], len(links)).min(axis=0)
        new = np.minimum(left, np.where(links, right, len(links)).min(axis=1))
        if (new == left).all():
            return left, right
        left = new


def near_duplicates(rows: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
                    cosine: float = 0.98, recall: float = 0.9999) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept`` (the id is the component's).

    Only vectors with equal labels and dimensions are compared. Vectors that are null, zero or hold
    null or non-finite components, and those without a label, link with nothing. Equal vectors are
    compared once, as one with their number.
    """
    rows = stored(rows.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), F.col(label).alias("_label"), F.col(vector).alias("_v")), "vectors")

    @F.pandas_udf("array<double>")
    def normal(vectors: pd.Series) -> pd.Series:
        return vectors.map(unit)

    distinct = rows.where("_label is not null and _v is not null").groupBy("_label", "_v").agg(F.min("_row").alias("rep"), F.count(F.lit(1)).alias("copies"))
    units = stored(distinct.withColumn("x", normal("_v")).where("x is not null").select("_label", "_v", "rep", "copies", "x", F.size("x").alias("size")), "units")
    links, edges = [], []
    for size, n in sorted(units.groupBy("size").count().collect()):
        group = units.where(F.col("size") == size)
        sample = np.array([r["x"] for r in group.select("x").orderBy(F.xxhash64("rep")).limit(SAMPLE).collect()])
        found = _linked(group, sample, n, cosine, recall)
        links.append(found.where("links > 0").groupBy("node").agg(F.sum("links").alias("links")))
        edges.append(found.where("root is not null").select(F.col("node").alias("src"), F.col("root").alias("dst")))
    empty = units.sparkSession.createDataFrame([], "node long, links long, src long, dst long")
    all_links, all_edges = empty.select("node", "links"), empty.select("src", "dst")
    for a, b in zip(links, edges):
        all_links, all_edges = all_links.unionByName(a), all_edges.unionByName(b)
    roots = cut_lineage(connected_components(all_edges))
    info = units.select("_label", "_v", "rep").join(all_links, F.col("rep") == F.col("node"), "left").drop("node")
    info = info.join(roots, F.col("rep") == F.col("node"), "left").select("_label", "_v", "links", F.coalesce("root", "rep").alias("root"))
    marked = cut_lineage(rows.join(info, ["_label", "_v"], "left").select("_id", "links", F.coalesce("root", "_row").alias("root")))
    smallest = marked.groupBy("root").agg(F.min("_id").alias("component_id"))
    out = marked.join(smallest, "root").select(F.col("_id").alias(id_col), F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"), "component_id")
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))


def _linked(group: DataFrame, sample: np.ndarray, n: int, cosine: float, recall: float) -> DataFrame:
    """``node, links, root``: partners (itself included) and links that hold components together."""
    size = sample.shape[1]
    half = max(1, size // 2)
    words = max(1, min(MOST_WORDS, ceil(sqrt(n / CELL))))
    books = [codebook(sample[:, :half], words), codebook(sample[:, half:] if size > 1 else np.zeros((len(sample), 1)), words)]
    # a step of this length in a random direction crosses a border further away only so rarely
    reach = sqrt(2 - 2 * cosine) * min(1.0, NormalDist().inv_cdf((1 + recall) / 2) / sqrt(size)) + 1e-9

    def place(batches):
        for batch in batches:
            x = np.array(batch["x"].tolist()).reshape(-1, size)
            (own_a, far_a), (own_b, far_b) = beyond(x[:, :half], books[0]), beyond(x[:, half:] if size > 1 else np.zeros((len(x), 1)), books[1])
            batch["cell"] = own_a * len(books[1]) + own_b
            batch["probes"] = [cells_within(a, b, reach) for a, b in zip(far_a, far_b)]
            yield batch[["_label", "rep", "copies", "x", "cell", "probes"]]

    kind = group.schema["_label"].dataType.simpleString()
    placed = stored(group.select("_label", "rep", "copies", "x").mapInPandas(place, f"_label {kind}, rep long, copies long, x array<double>, cell long, probes array<long>"), "cells")
    asks = placed.select("_label", F.explode("probes").alias("cell"), F.col("cell").alias("home"), "rep", "copies", "x")
    # A dense cell is cut into tiles of its own vectors by those that look there, so that no group is large.
    tiles = lambda rows, name: rows.groupBy("_label", "cell").agg(F.ceil(F.count(F.lit(1)) / TILE).alias(name))
    cut = tiles(placed, "_own").join(tiles(asks, "_asking"), ["_label", "cell"])
    some = lambda n: F.pmod(F.xxhash64("rep"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    members = placed.join(cut, ["_label", "cell"]).select("_label", "cell", some("_own").alias("own"), every("_asking").alias("asking"), "rep", "copies", "x", "probes", F.lit(None).cast("long").alias("home"))
    asks = asks.join(cut, ["_label", "cell"]).select("_label", "cell", every("_own").alias("own"), some("_asking").alias("asking"), "rep", "copies", "x", F.lit(None).cast("array<long>").alias("probes"), "home")

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        member = rows["probes"].notna()
        known, queries = rows[member], rows[~member]
        out = [pd.DataFrame({"node": [], "links": [], "root": []}, dtype="Int64")]
        if len(known):
            y, reps, copies = np.array(known["x"].tolist()), known["rep"].to_numpy(), known["copies"].to_numpy()
            looks, looker = np.concatenate(known["probes"].tolist()), np.repeat(np.arange(len(known)), known["probes"].map(len))
            for at in range(0, len(queries), BLOCK):
                part = queries.iloc[at : at + BLOCK]
                nodes = part["rep"].to_numpy()
                links = (np.array(part["x"].tolist()) @ y.T >= cosine) | (nodes[:, None] == reps)
                # Where the partner looks back into this vector's cell, it counts the link there itself.
                homes, home = np.unique(part["home"].to_numpy().astype(np.int64), return_inverse=True)
                back = np.zeros((len(homes), len(known)), bool)
                row = np.searchsorted(homes, looks)
                row[row == len(homes)] = 0
                same = homes[row] == looks
                back[row[same], looker[same]] = True
                left, right = _blocks(links)
                hit = right < len(part)
                out.append(pd.DataFrame({"node": nodes, "links": links @ copies, "root": nodes[left]}, dtype="Int64"))
                missed = part["copies"].to_numpy() @ (links & ~back[home])
                out.append(pd.DataFrame({"node": reps[hit], "links": missed[hit], "root": nodes[right[hit]]}, dtype="Int64"))
        return pd.concat(out)

    both = members.unionByName(asks)
    return cut_lineage(both.groupBy("_label", "cell", "own", "asking").applyInPandas(verify, "node long, links long, root long"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all vectors with a cosine of 0.98 or more and the same label."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
