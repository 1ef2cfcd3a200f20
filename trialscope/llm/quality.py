"""Quality of whole texts by the votes of the most similar labelled texts.

A text is described by its hashed words, by the shapes of its words (capitals, digits and signs that
remain once lower-case letters are taken out) and by how often words repeat themselves. Latent
directions of a labelled sample reduce that to a short vector; every document's cosine with every
labelled vector is computed in blocks, and the nearest ones vote with their similarity.
"""

from __future__ import annotations

import zlib
from collections import Counter
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.text import fold, labelled_sample, read_table

WORD_BUCKETS, SHAPE_BUCKETS = 2048, 512
DIMENSIONS = 32
#: Most labelled rows; with DIMENSIONS it bounds what is broadcast (half a megabyte).
SAMPLE = 4096
NEIGHBOURS = 15
BLOCK = 512
FOLDS = 5
KEEP_FROM = 0.3
_SHAPE = bytes(65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256))
_PLAIN = bytes([*range(97, 123), *range(128, 256)])


def _hashed(counts: Counter, buckets: int) -> np.ndarray:
    at = np.fromiter(map(zlib.crc32, counts), dtype=np.int64, count=len(counts)) % buckets
    v = np.bincount(at, weights=np.log1p(np.fromiter(counts.values(), dtype=float, count=len(counts))), minlength=buckets)
    return v / max(1e-9, np.sqrt((v**2).sum()))


def features(text: str | None) -> np.ndarray:
    """Unit blocks for words and shapes, and the shares of shaped, repeated and distinct words."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.lower().split()
    if not words:
        return np.zeros(WORD_BUCKETS + SHAPE_BUCKETS + 3, dtype=np.float32)
    shapes = Counter(raw.translate(_SHAPE, _PLAIN).split())
    counts = Counter(words)
    shares = [sum(shapes.values()) / len(words), sum(map(eq, words, words[1:])) / len(words), len(counts) / len(words)]
    return np.concatenate([_hashed(counts, WORD_BUCKETS), 2 * _hashed(shapes, SHAPE_BUCKETS), 2 * np.array(shares)]).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit(rows: DataFrame) -> dict:
    """Latent directions and labelled vectors from ``text, label`` rows, at most SAMPLE of them."""

    def describe(batches):
        for batch in batches:
            yield pd.DataFrame({"x": [features(t).astype(np.float16).tobytes() for t in batch["text"]], "label": batch["label"]})

    found = rows.mapInPandas(describe, "x binary, label double").collect()
    if not found:
        return {"directions": np.zeros((WORD_BUCKETS + SHAPE_BUCKETS + 3, 1), np.float32), "vectors": np.zeros((0, 1), np.float32), "labels": np.zeros(0)}
    found.sort(key=lambda r: (bytes(r["x"]), r["label"]))
    x = np.frombuffer(b"".join(r["x"] for r in found), dtype=np.float16).reshape(len(found), -1).astype(np.float32)
    basis = np.random.default_rng(3).standard_normal((x.shape[1], min(DIMENSIONS + 16, len(x)))).astype(np.float32)
    for _ in range(5):  # subspace iteration towards the leading right singular vectors
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    rotate = np.linalg.svd(x @ basis, full_matrices=False)[2].T
    directions = (basis @ rotate)[:, :DIMENSIONS].astype(np.float32)
    return {"directions": directions, "vectors": _unit(x @ directions), "labels": np.array([r["label"] for r in found])}


def votes(model: dict, texts: list[str | None]) -> np.ndarray:
    """Share of label 1 among the nearest labelled texts, weighted by a steep power of the cosine.

    A text without words has no neighbours and gets the label's share in the sample; without any
    labelled text the score is 0.5.
    """
    labels = model["labels"]
    if not len(labels):
        return np.full(len(texts), 0.5)
    out = np.empty(len(texts))
    k = min(NEIGHBOURS, len(labels))
    for at in range(0, len(texts), BLOCK):
        x = np.array([features(t) for t in texts[at : at + BLOCK]]) @ model["directions"]
        cosines = _unit(x) @ model["vectors"].T
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(cosines, near, axis=1), 0, 1).astype(float) ** 8 + 1e-9
        share = (weight * labels[near]).sum(axis=1) / weight.sum(axis=1)
        out[at : at + BLOCK] = np.where(np.abs(x).sum(axis=1) > 0, share, labels.mean())
    return np.clip(out, 0, 1)


def quality_score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality") -> Column:
    """A score from 0 to 1 for each whole ``text`` of ``docs``, learned from ``labels`` outside fold 0."""
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(docs, labels, id_col, text, label, FOLDS, SAMPLE)))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(votes(model.value, list(texts)))

    return score(F.col(text))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents: id, whether held out, score, and 1 from a score of 0.3."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", quality_score(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
