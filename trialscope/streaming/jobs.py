"""Structured Streaming jobs over an arriving raw export.

``stream_clean_events`` appends each micro-batch's new clean events to a table. Repeats are found
by comparing with the table itself, so no row has to stay in memory between batches. A batch
has a folder of its own in the table; one that is run again after a stop replaces that folder,
so every event is written exactly once.

``run_trial_stream`` drives :class:`BucketedTrialState` from ``foreachBatch``: each
micro-batch is merged into the bucketed clean table, counts, marts and day counts, so late
rows (days late, or repeats of old rows) land in their own organisation and trial day
rather than being dropped by a watermark.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.config import RAW_COLUMNS, TrialSpec
from trialscope.operators import cleaning
from trialscope.sources.storage import write_parquet
from trialscope.sources.tables import CLEAN_EVENTS_SCHEMA, RAW_EVENTS_SCHEMA
from trialscope.streaming.state import BucketedTrialState


def _raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_clean_events(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all raw files available under ``source`` into the clean table at ``out_dir``.

    Rerunning with the same checkpoint resumes where the previous run stopped.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        new = cleaning.dedup_events(cleaning.parse_times(batch.select(*RAW_COLUMNS)))
        if batch_id:
            folders = [os.path.join(out_dir, f"batch={earlier}") for earlier in range(batch_id)]
            known = batch.sparkSession.read.schema(CLEAN_EVENTS_SCHEMA).parquet(*folders).select(*[F.col(c).alias(f"_{c}") for c in RAW_COLUMNS])
            new = new.join(known, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RAW_COLUMNS]), "left_anti")
        write_parquet(cleaning.add_trial_context(new), os.path.join(out_dir, f"batch={batch_id}"))

    query = (
        _raw_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(out_dir).select(*CLEAN_EVENTS_SCHEMA.names)


def run_trial_stream(spark: SparkSession, source: str, spec: TrialSpec, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, buckets: int = 16) -> BucketedTrialState:
    """Merge every raw file available under ``source`` into the bucketed state at ``out_dir``.

    Each micro-batch's ``created_at`` is the batch's processing time.
    """
    state = BucketedTrialState(spark, spec, out_dir, buckets=buckets, created_at_policy="changed")

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id, F.current_timestamp())

    query = (
        _raw_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def incremental_upsert(spark: SparkSession, raw_slice: DataFrame, spec: TrialSpec, out_dir: str, slice_id: int,
                       as_of, buckets: int = 16) -> DataFrame:
    """Merge one slice of raw rows into the marts at ``out_dir``; returns the activation mart.

    The first slice builds every table; later slices recompute only the organisations that they hold
    rows of, stamping those with the slice's as-of time.
    Rerunning an interrupted slice with the same ``slice_id`` is safe.
    """
    state = BucketedTrialState(spark, spec, out_dir, buckets=buckets, created_at_policy="touched")
    state.apply(raw_slice, slice_id, as_of)
    return state.table("activation")
