"""Near-duplicate texts by 64-bit SimHash fingerprints, with a planned Hamming-distance join.

A fingerprint holds, for each bit, the majority over the hashes of the text's word shingles.
Fingerprints that differ in at most ``max_distance`` bits are linked, and links chain into
components.

The join rests on the general pigeonhole principle: split the bits into m parts and give part i
a threshold t_i, with the t_i summing to max_distance - m + 1 (a threshold of -1 leaves a part
out). Two fingerprints within the distance then agree up to t_i bits in at least one part i.
The parts hold bits that vary together, and a dynamic programme picks the thresholds with the
fewest expected candidates, from the distance distribution of each part over all fingerprints.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.components import connected_components
from trialscope.llm.text import ascii_words, numbered, read_table
from trialscope.sources.storage import cut_lineage

BITS = 64
#: Bits of one block; its histogram has at most 2^16 entries however large the corpus is.
BLOCK_BITS = 16
#: Shingles whose bits are counted at once, which bounds the memory a very long text needs.
CHUNK = 1 << 16
#: What shuffling one probe costs, in candidates verified.
PROBE_COST = 8.0


def fingerprint(text: str | None, width: int = 3, seed: int = 42) -> int:
    """Majority bits over XXH64 of the text's ``width``-word shingles, repeats included.

    A text with fewer words is one shingle; a text without words (or null) gives zero.
    """
    words = ascii_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    total = max(1, len(words) - width + 1)
    last = ends[width - 1 :] or ends[-1:]
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, total, CHUNK):
        spans = zip(starts[at : at + CHUNK], last[at : at + CHUNK])
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", width: int = 3, seed: int = 42, name: str = "_fp") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width, seed) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(name, of(F.col(text)))


@dataclass(frozen=True)
class Part:
    """Bits probed together, and how many of them may differ."""

    mask: int
    threshold: int

    def flips(self) -> list[int]:
        """Every pattern of at most ``threshold`` bits inside the mask, as signed integers."""
        bits = [1 << b for b in range(BITS) if self.mask >> b & 1]
        return [_signed(sum(c)) for r in range(self.threshold + 1) for c in combinations(bits, r)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _agreement(fps: DataFrame) -> np.ndarray:
    """|correlation| of every two bits over all fingerprints, from per-task co-occurrence counts."""

    def count(batches):
        both = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            raw = batch["fp"].to_numpy(dtype=np.int64).astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.hstack([np.unpackbits(raw, axis=1)[:, ::-1], np.ones((len(raw), 1), dtype=np.uint8)]).astype(np.float32)
            both += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(both.size), "n": both.ravel()})

    cells = fps.select("fp").mapInPandas(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    both = np.zeros((BITS + 1) ** 2)
    for row in cells:
        both[row["cell"]] = row["n"]
    both = both.reshape(BITS + 1, BITS + 1)
    n = max(1.0, both[-1, -1])
    mean = both[-1, :-1] / n
    cov = both[:-1, :-1] / n - np.outer(mean, mean)
    spread = np.sqrt(np.clip(np.diag(cov), 1e-12, None))
    return np.abs(cov / np.outer(spread, spread))


def correlated_blocks(agreement: np.ndarray, width: int = BLOCK_BITS) -> list[int]:
    """Masks of ``width`` bits each, grown greedily from the bits that vary together most."""
    free, masks = set(range(len(agreement))), []
    while free:
        rest = sorted(free)
        block = [max(rest, key=lambda b: (agreement[b, rest].sum(), -b))]
        free.remove(block[0])
        while free and len(block) < width:
            block.append(max(sorted(free), key=lambda b: (agreement[b, block].sum(), -b)))
            free.remove(block[-1])
        masks.append(sum(1 << b for b in block))
    return masks


def _distance_shares(fps: DataFrame, masks: list[int], up_to: int) -> np.ndarray:
    """Per block, the share of all ordered pairs at distance 0..up_to within the block.

    The histogram of a block's values is convolved with itself by a Walsh-Hadamard transform,
    so all pairs count without being formed.
    """
    keys = F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("block", "value")
    rows = fps.select(keys).groupBy("block", "value").count().collect()
    shares = np.zeros((len(masks), up_to + 1))
    for i, mask in enumerate(masks):
        bits = [b for b in range(BITS) if mask >> b & 1]
        own = [(r["value"], r["count"]) for r in rows if r["block"] == i]
        values = np.array([v for v, _ in own], dtype=np.int64)
        packed = sum((((values >> b) & 1) << j for j, b in enumerate(bits)), np.zeros(len(values), dtype=np.int64))
        h = np.bincount(packed, weights=np.array([c for _, c in own], dtype=float), minlength=1 << len(bits))
        total = max(1.0, h.sum()) ** 2
        step = 1
        while step < len(h):
            h = h.reshape(-1, 2, step)
            h = np.stack([h[:, 0] + h[:, 1], h[:, 0] - h[:, 1]], axis=1).ravel()
            step *= 2
        weight = np.array([bin(k).count("1") for k in range(len(h))])
        power = np.bincount(weight, weights=h**2, minlength=len(bits) + 1)
        for d in range(up_to + 1):
            ball = [sum((-1) ** j * comb(w, j) * comb(len(bits) - w, d - j) for j in range(d + 1)) for w in range(len(bits) + 1)]
            shares[i, d] = max(0.0, float(np.dot(power, ball)) / len(h) / total)
    return shares


def allocate(shares: list[np.ndarray], widths: list[int], n: float, max_distance: int) -> tuple[float, list[int]]:
    """Thresholds of the parts with the lowest expected cost, by dynamic programming.

    The cost of a part is its probes and the candidates that they are expected to meet.
    """
    need = max_distance - len(widths) + 1
    best = {0: (0.0, [])}
    for share, width in zip(shares, widths):
        costs = {-1: 0.0}
        for t in range(max_distance + 1):
            probes = sum(comb(width, r) for r in range(t + 1))
            costs[t] = n * (probes + 1) * PROBE_COST + n * n / 2 * float(share[: t + 1].sum())
        grown: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, extra in costs.items():
                if total + t not in grown or cost + extra < grown[total + t][0]:
                    grown[total + t] = (cost + extra, [*chosen, t])
        best = grown
    return best[need]


def plan_parts(fps: DataFrame, max_distance: int) -> list[Part]:
    """The cheapest way to probe: blocks of correlated bits, alone or joined to wider parts."""
    masks = correlated_blocks(_agreement(fps))
    shares = _distance_shares(fps, masks, max_distance)
    n = float(fps.count())
    plans = []
    for groups in ([[0], [1], [2], [3]], [[0, 1], [2], [3]], [[0, 1], [2, 3]]):
        joined = []
        for group in groups:
            share = shares[group[0]]
            for other in group[1:]:
                share = np.convolve(share, shares[other])[: max_distance + 1]
            joined.append(share)
        cost, thresholds = allocate(joined, [BLOCK_BITS * len(g) for g in groups], n, max_distance)
        plans.append((cost, [Part(sum(masks[i] for i in g), t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def fingerprint_links(fps: DataFrame, max_distance: int) -> DataFrame:
    """``src, dst``: distinct fingerprints (column ``fp``) that differ in 1 to ``max_distance`` bits."""
    probes, index = [], []
    for i, part in enumerate(plan_parts(fps, max_distance)):
        mask = F.lit(_signed(part.mask))
        own: Column = F.col("fp").bitwiseAND(mask)
        index.append(F.struct(F.lit(i).alias("part"), own.alias("key")))
        probes += [F.struct(F.lit(i).alias("part"), own.bitwiseXOR(F.lit(f)).alias("key")) for f in part.flips()]
    left = fps.select(F.col("fp").alias("src"), F.inline(F.array(*probes)))
    right = fps.select(F.col("fp").alias("dst"), F.inline(F.array(*index)))
    apart = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    return left.join(right, ["part", "key"]).where((F.col("src") < F.col("dst")) & (apart <= max_distance)).select("src", "dst")


def with_component(hashed: DataFrame, id_col: str, max_distance: int = 3) -> DataFrame:
    """``hashed`` (an id and ``_fp``) with ``_root``, its component, and ``component_id``, the smallest id there.

    Copies share a fingerprint and meet as one row with the smallest id, so a large group of copies
    costs as much as one document.
    """
    fps = cut_lineage(hashed.groupBy(F.col("_fp").alias("fp")).agg(F.min(id_col).alias("first_id")))
    roots = cut_lineage(connected_components(fingerprint_links(fps, max_distance)))
    linked = fps.join(roots, fps["fp"] == roots["node"], "left").select("fp", F.coalesce("root", "fp").alias("_root"), "first_id")
    smallest = linked.groupBy("_root").agg(F.min("first_id").alias("component_id"))
    labels = linked.select("fp", "_root").join(smallest, "_root").withColumnRenamed("fp", "_fp")
    return hashed.join(labels, "_fp", "left")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Null and empty texts share fingerprint zero and are linked like any others. Repeated rows stay
    repeated. A component of documents without ids has a null ``component_id``.
    """
    ids = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"))
    hashed = cut_lineage(with_fingerprint(ids, "_text", width).select("_id", "_fp"))
    return with_component(hashed, "_id", max_distance).select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of every component: the one with the smallest id, nulls last."""
    rows = numbered(with_fingerprint(docs.select(F.struct("*").alias("doc")), f"doc.{text}", width), "simhash")
    found = with_component(rows.select(F.col(f"doc.{id_col}").alias("_id"), "_row", "_fp"), "_id", max_distance)
    order = F.struct(F.col("_id").isNull().alias("none"), "_id", "_row")
    kept = found.groupBy("_root").agg(F.min(order).alias("best")).select(F.col("best._row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select("doc.*")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents, on three-word shingles and three bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
