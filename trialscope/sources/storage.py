"""Where jobs write, and how they replace earlier output safely.

Jobs write under a shared folder that every executor can reach. On a cluster that is the
folder named by ``spark.checkpoint.dir``; the session is asked for it and never overridden.
Only when the setting is absent (a local session, as in tests) does the library create a
fresh folder of its own and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created locally only when none is configured."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{_CHECKPOINT_KEY} must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="trialscope-")
    spark.conf.set(_CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Output folder of one job: ``out_dir`` when given, else ``<shared>/<job>``."""
    return (out_dir or os.path.join(shared_dir(spark), job)).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df`` (a full refresh, never an append)."""
    df.write.mode("overwrite").parquet(path)


def switch_folder(spark: SparkSession, new: str, path: str) -> None:
    """Put the folder ``new`` in the place of ``path``, with all tables in it at once.

    What ``path`` held before stays beside it under a name of its own, for its owner to remove.
    """
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = as_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    before = as_path(f"{path}-before-{uuid.uuid4().hex[:12]}")
    held = fs.exists(as_path(path))
    if held and not fs.rename(as_path(path), before):
        raise OSError(f"cannot move {path} aside")
    fs.mkdirs(as_path(path).getParent())
    if not fs.rename(as_path(new), as_path(path)):
        if held:
            fs.rename(before, as_path(path))
        raise OSError(f"cannot move {new} to {path}")


# CSV settings shared by writer and reader so a round trip is lossless: quotes are escaped
# by doubling, surrounding spaces are kept, zone-less times carry microseconds.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Replace the CSV folder at ``path``: header row, microsecond zone-less timestamps.

    A compressed file is read by one task, so compress only tables that many tasks write.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path, compression=compression)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the stored copy.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
