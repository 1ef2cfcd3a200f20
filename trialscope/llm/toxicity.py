"""Toxicity of whole texts by a factorization machine over hashed terms.

Terms are a text's distinct words and the beginnings of longer words, which carry inflected
insults. Features are the terms that tell the classes apart by themselves, and those of the pairs
that do so only together. The machine learns a weight and a factor vector for each feature, so that
two terms can mean more together than apart.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.text import ascii_words, fold, labelled_sample, read_table
from trialscope.sources.storage import cut_lineage

BUCKETS = 1 << 18
PREFIXES = (4, 5, 6)
FEATURES = 1024
#: Most labelled rows that the machine is fitted on.
SAMPLE = 20_000
#: A term must occur in so many labelled texts before it can become a feature.
LEAST_TEXTS = 4
#: Standard deviations from chance at which a term, and a pair of terms, counts as telling. There are
#: millions of pairs, so that some stray five deviations by luck.
TERM_FROM, PAIR_FROM = 2.5, 6.0
#: Most frequent terms whose pairs are compared, terms compared with all others in one task, and the
#: most pairs that become features. A rare pair cannot stray far enough from chance to be told from it.
PAIRED, BLOCK, PAIRS = 8192, 512, 128
FOLDS = 5
_MARKS = b".,;:!?\"'()[]{}*#&%$|-"


def terms(text: str | None) -> np.ndarray:
    """Hashed distinct words, without outer punctuation, and their beginnings."""
    words = {w.strip(_MARKS) for w in set(ascii_words(text))}
    found = set(words)
    for n in PREFIXES:
        found.update([b"^" + w[:n] for w in words if len(w) > n])
    found.discard(b"")
    return np.unique(np.fromiter(map(zlib.crc32, found), dtype=np.int64, count=len(found)) % BUCKETS)


def _term_counts(rows: DataFrame) -> DataFrame:
    """``bucket, clean, toxic``: the labelled texts of either class that hold a term of the bucket."""

    def count(batches):
        seen = np.zeros((2, BUCKETS))
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen[int(label), terms(text)] += 1
        used = np.flatnonzero(seen.sum(axis=0))
        yield pd.DataFrame({"bucket": used, "clean": seen[0, used], "toxic": seen[1, used]})

    sums = rows.mapInPandas(count, "bucket int, clean double, toxic double").groupBy("bucket")
    return sums.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS)


def _telling_terms(counts: DataFrame, share: float) -> set[int]:
    """The buckets whose texts are toxic far more, or less, often than chance would have it."""
    n = F.col("clean") + F.col("toxic")
    far = F.abs(F.col("toxic") - n * share) / F.sqrt(n * share * (1 - share))
    return {r["bucket"] for r in counts.where(far >= TERM_FROM).orderBy(far.desc(), "bucket").limit(FEATURES).collect()}


def _telling_pairs(rows: DataFrame, counts: DataFrame) -> set[int]:
    """The buckets of pairs whose texts are toxic far more, or less, often than those of either term.

    What travels is one bit for each labelled text and frequent term, 20 MB at most.
    """
    spark = rows.sparkSession
    common = np.array(sorted(map(tuple, counts.orderBy((F.col("clean") + F.col("toxic")).desc(), "bucket").limit(PAIRED).collect())))
    if not len(common):
        return set()
    buckets, share = common[:, 0].astype(np.int64), common[:, 2] / common[:, 1:].sum(axis=1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-3))

    def mark(batches):
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "bits": [np.packbits(np.isin(buckets, terms(t))).tobytes() for t in batch["text"]]})

    marks = rows.mapInPandas(mark, "label double, bits binary").collect()
    bits = np.frombuffer(b"".join(r["bits"] for r in marks), dtype=np.uint8).reshape(len(marks), -1)
    sample = spark.sparkContext.broadcast((bits, np.array([r["label"] for r in marks], dtype=np.float32)))

    def compare(batches):
        bits, label = sample.value
        for first in (int(i) * BLOCK for batch in batches for i in batch["id"]):
            own = slice(first, first + BLOCK)
            n = toxic = 0.0
            for at in range(0, len(bits), 1024):
                held = np.unpackbits(bits[at : at + 1024], axis=1, count=len(buckets)).astype(np.float32)
                n = n + held[:, own].T @ held
                toxic = toxic + (held[:, own] * label[at : at + 1024, None]).T @ held
            root = np.sqrt(np.maximum(n, 1))
            far = np.minimum(np.abs(toxic - n * share[own, None]) / (root * spread[own, None]), np.abs(toxic - n * share) / (root * spread))
            i, j = np.nonzero(np.triu(far >= PAIR_FROM, first + 1))
            best = np.argsort(-far[i, j], kind="stable")[:PAIRS]
            yield pd.DataFrame({"a": buckets[first + i[best]], "b": buckets[j[best]], "far": far[i[best], j[best]]})

    blocks = -(-len(buckets) // BLOCK)
    pairs = spark.range(0, blocks, 1, blocks).mapInPandas(compare, "a int, b int, far double")
    return {bucket for r in pairs.orderBy(F.desc("far"), "a", "b").limit(PAIRS).collect() for bucket in (r["a"], r["b"])}


def fit(rows: DataFrame) -> dict:
    """Bias, weights and factors from ``text, label`` rows; without both classes, the label's share."""
    rows = cut_lineage(rows.select("text", F.col("label").cast("double").alias("label")))
    n, share = rows.agg(F.count(F.lit(1)), F.avg("label")).first()
    features = np.zeros(0, dtype=np.int64)
    if n and 0 < share < 1:
        counts = cut_lineage(_term_counts(rows))
        features = np.array(sorted(_telling_terms(counts, share) | _telling_pairs(rows, counts)), dtype=np.int64)
    if not len(features):
        level = 0.0 if not n else share
        bias = float(np.log((level * n + 0.5) / ((1 - level) * n + 0.5)))
        return {"features": np.zeros(0, dtype=np.int64), "bias": bias, "weights": np.zeros(0), "factors": np.zeros((0, 1))}
    size = len(features)

    @F.udf(VectorUDT())
    def vector(text):
        return Vectors.sparse(size, [(int(i), 1.0) for i in np.flatnonzero(np.isin(features, terms(text)))])

    data = cut_lineage(rows.select(vector("text").alias("features"), "label"))
    model = FMClassifier(factorSize=4, maxIter=80, stepSize=0.1, regParam=1e-4, initStd=0.01, seed=5).fit(data)
    return {"features": features, "bias": model.intercept, "weights": model.linear.toArray(), "factors": model.factors.toArray()}


def probability(model: dict, text: str | None) -> float:
    """Logistic of bias, summed weights and the pairwise products of the factors of present terms."""
    at = np.flatnonzero(np.isin(model["features"], terms(text), assume_unique=True))
    factors = model["factors"][at]
    pairs = (factors.sum(axis=0) ** 2 - (factors**2).sum(axis=0)).sum() / 2
    return float(1 / (1 + np.exp(-np.clip(model["bias"] + model["weights"][at].sum() + pairs, -50, 50))))


def toxicity_score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic") -> Column:
    """The probability that each whole ``text`` of ``docs`` is toxic, learned from ``labels`` outside fold 0.

    Null and empty texts have no terms and get the machine's bias alone.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(docs, labels, id_col, text, label, FOLDS, SAMPLE)))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([probability(model.value, t) for t in texts], dtype=float)

    return score(F.col(text))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents: id, whether held out, score, and 1 from a score of 0.5."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", toxicity_score(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
