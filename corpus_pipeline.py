"""From raw documents to packed training sequences.

Documents of low quality go first, then toxic ones, then near copies; what is left is mixed to the
source weights and packed. Each stage's result is written as Parquet and read back for the next, so
a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.llm.mixing import mix_documents
from trialscope.llm.packing import default_vocabulary, pack
from trialscope.llm.quality import KEEP_FROM, quality_score
from trialscope.llm.simhash import deduplicate
from trialscope.llm.text import read_table, stored
from trialscope.llm.toxicity import toxicity_score

TOXIC_FROM = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(quality_score(docs, read_table(spark, sf_dir, "labels")) >= KEEP_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return docs.where(toxicity_score(docs, read_table(spark, sf_dir, "labels")) < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: three-word shingles, at most three bits apart."""
    return deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048 ids, one row per piece of a document."""
    return pack(docs, default_vocabulary(), with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
