"""Shared pieces: reading tables, ASCII words, and the held-out rule of the learned operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.sources.storage import run_dir

#: A word is a run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def ascii_words(text: str | None) -> list[bytes]:
    """Words of the text as UTF-8, with A-Z lower-cased and every other character kept.

    ``bytes.lower`` and ``bytes.split`` touch ASCII only, which is exactly that rule.
    """
    return (text or "").encode("utf-8", "replace").lower().split()


def fold(key: Column, folds: int) -> Column:
    """Fold of a row from the CRC-32 of its id written as text; fold 0 is held out of training."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def slices(batches, rows: int = 512):
    """The pandas frames of ``batches`` a few rows at a time, so that what is made of them stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Later steps then neither repeat the work nor depend on executors that held it. The files stay
    for as long as the returned frame may be used; whoever owns the shared folder cleans it.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """``docs`` stored with a row number ``_row`` that tells apart rows that are equal otherwise."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), job)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text: str, label: str, folds: int, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents outside fold 0, drawn by a hash of the id.

    Null labels and ids are left out, as are ids whose labels disagree. A repeated id counts once, with
    the text that comes first in order.
    """
    key = F.col(id_col)
    marked = labels.where(key.isNotNull() & F.col(label).isNotNull() & (fold(key, folds) != 0)).groupBy(key.alias("_key"))
    marked = marked.agg(F.min(label).alias("label"), F.max(label).alias("_most")).where("label = _most")
    chosen = marked.orderBy(F.xxhash64("_key"), "_key").limit(most).select("_key", F.col("label").cast("double").alias("label"))
    found = docs.select(key.alias("_key"), F.col(text).alias("text")).join(F.broadcast(chosen), "_key")
    return found.groupBy("_key", "label").agg(F.min("text").alias("text")).select("text", "label")
