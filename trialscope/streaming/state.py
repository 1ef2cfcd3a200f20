"""Incremental state: clean events, totals, counts, marts and day counts kept current by merge.

Rows belong to buckets, ``bucket = pmod(hash(org), B)``. A batch of new raw rows touches only the
buckets of its organisations:

1. the batch's rows are parsed and compared with the clean events held so far, so a repeat arriving
   any time later counts once; only events that are new are added, none held before is written again;
2. new events are summed, and their sums added to the stored totals and organisation x day counts;
3. the organisation x activity model and both marts of the batch's organisations are recomputed from
   these totals; rows of other organisations are carried over as they are;
4. every table goes to a new folder of its own, and one small file, written last, says which folder
   now holds each touched bucket.

A merge that stops before that last file has changed nothing that readers see. Merging a batch again
gives the same rows, so batches may be repeated or come in any order and none is ever skipped. One
merge runs at a time. Folders that no bucket refers to any more stay until whoever owns ``out_dir``
removes them; those of clean events all stay in use.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from trialscope.config import ORG, RAW_COLUMNS, TrialSpec
from trialscope.functions.stats import safe_div
from trialscope.operators import cleaning, marts, rollups
from trialscope.operators.checks import KeyViolation
from trialscope.sources.storage import cut_lineage

# Rows that one task compares with one another, about 300 MB of memory.
ROWS_PER_TASK = 1 << 20
VERSIONS_SCHEMA = "turn long, bucket int, version string"


def bucket_of(org: Column, buckets: int) -> Column:
    return F.pmod(F.hash(org), F.lit(buckets)).cast("int")


class BucketedTrialState:
    """Incrementally maintained clean events, counts, marts and day counts."""

    def __init__(self, spark: SparkSession, spec: TrialSpec, out_dir: str, buckets: int = 16,
                 created_at_policy: str = "changed"):
        if created_at_policy not in ("changed", "touched"):
            raise ValueError("created_at_policy is 'changed' or 'touched'")
        self.spark = spark
        self.spec = spec
        self.out_dir = out_dir
        self.buckets = buckets
        self.policy = created_at_policy
        self._schemas: dict[str, StructType] = {}

    def path(self, table: str) -> str:
        return os.path.join(self.out_dir, table)

    def _merges(self) -> dict[int, list[Row]]:
        """For each bucket the merges that hold rows of it, ``turn, version``, latest last; empty before the first."""
        try:
            versions = self.spark.read.schema(VERSIONS_SCHEMA).parquet(self.path("versions"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        merges = F.sort_array(F.collect_list(F.struct("turn", "version")))
        return dict(tuple(r) for r in versions.groupBy("bucket").agg(merges).collect())

    def _rows(self, table: str, held: dict[int, list[Row]]) -> DataFrame | None:
        """Current rows of the buckets in ``held``; None when there are none.

        Each merge adds a folder of clean events; of any other table, a bucket's latest folder has all rows.
        """
        if not held:
            return None
        if table == "clean":
            return self._stored(table, *sorted({m.version for merges in held.values() for m in merges})).where(F.col("bucket").isin(sorted(held)))
        latest: dict[str, list[int]] = {}
        for bucket, merges in held.items():
            latest.setdefault(merges[-1].version, []).append(bucket)
        parts = [self._stored(table, version).where(F.col("bucket").isin(buckets)) for version, buckets in sorted(latest.items())]
        return reduce(DataFrame.unionByName, parts)

    def _stored(self, table: str, *versions: str) -> DataFrame:
        reader = self.spark.read.schema(self._schemas[table]) if table in self._schemas else self.spark.read
        df = reader.parquet(*[os.path.join(self.path(table), version) for version in versions])
        self._schemas[table] = df.schema
        return df

    def table(self, table: str) -> DataFrame:
        """A maintained table without its bookkeeping columns."""
        df = self._rows(table, self._merges())
        if df is None:
            raise FileNotFoundError(self.path(table))
        return df.drop("bucket", "recomputed")

    def _write(self, df: DataFrame, table: str, version: str) -> None:
        """``df`` in a new folder, ordered so that a read of some buckets skips the others' pages.

        An organisation's rows lie together, as its facts repeat on each of them.
        """
        rows = df.withColumn("bucket", bucket_of(F.col(ORG), self.buckets))
        rows.sortWithinPartitions("bucket", ORG).write.parquet(os.path.join(self.path(table), version))

    def _publish(self, touched: list[int], version: str, held: dict[int, list[Row]]) -> None:
        """From now on ``version`` holds the touched buckets: one file, appended as a whole."""
        turn = 1 + max((merges[-1].turn for merges in held.values()), default=0)
        rows = self.spark.createDataFrame([(turn, bucket, version) for bucket in touched], VERSIONS_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self.path("versions"))

    def apply(self, raw_batch: DataFrame, batch_id: int, as_of) -> list[int]:
        """Merge a batch of raw export rows; returns the buckets rewritten."""
        batch = raw_batch.select(*RAW_COLUMNS)
        affected = cut_lineage(batch.select(ORG).distinct())
        touched = sorted(r[0] for r in affected.select(bucket_of(F.col(ORG), self.buckets)).distinct().collect())
        if not touched:
            return []
        held = {bucket: merges for bucket, merges in self._merges().items() if bucket in touched}
        version = f"{batch_id}-{uuid.uuid4().hex[:12]}"

        def merge(table: str, rows: DataFrame) -> DataFrame:
            """Put ``rows`` in the place of the affected organisations' rows; returns them as stored."""
            rows = rows.withColumn("recomputed", F.lit(True))
            old = self._rows(table, held)
            if old is not None:
                others = old.drop("bucket").join(affected, ORG, "left_anti").withColumn("recomputed", F.lit(False))
                rows = others.unionByName(rows)
            self._write(rows, table, version)
            return self._stored(table, version).where("recomputed").drop("bucket", "recomputed")

        self._write(self._new_events(batch, self._rows("clean", held)), "clean", version)
        new = self._stored("clean", version)
        self._write(self._added("totals", rollups.event_totals(new), held), "totals", version)
        day = cleaning.with_trial_day(new.where(F.col(ORG).isNotNull() & F.col("days_into_trial").isNotNull()))
        days = day.groupBy(ORG, "trial_day_int").agg(F.count(F.lit(1)).alias("event_count"))
        self._write(self._added("day_counts", days, held), "day_counts", version)

        totals = self._stored("totals", version).join(affected, ORG, "left_semi")
        counts = merge("counts", rollups.org_activity_counts(rollups.activity_rollup(totals), rollups.org_facts(totals), self.spec))
        goals = merge("goals", self._keep_created_at(marts.mart_trial_goals(counts, self.spec, as_of), self._rows("goals", held)))
        merge("activation", marts.mart_trial_activation(goals, self.spec))
        self._verify({name: self._stored(name, version) for name in ("goals", "activation")})
        self._publish(touched, version, held)
        return touched

    @staticmethod
    def _new_events(batch: DataFrame, known: DataFrame | None) -> DataFrame:
        """Clean events of the batch that are not among the ``known`` ones, each once.

        Repeats have the same time, so only known events of dates in the batch are compared with it.
        Rows are dealt to tasks before they are compared, to more tasks the more rows there are: hardly any
        repeat, and a small file can hold more rows than one task has memory for.
        """
        rows = cleaning.parse_times(batch).withColumn("_known", F.lit(False))
        size = batch.count()
        if known is not None:
            # one row for each date of the calendar at most
            dates = cleaning.parse_times(batch.select("event_ts")).select(F.to_date("event_ts").alias("_date")).distinct()
            known = known.join(F.broadcast(dates), F.to_date("event_ts").eqNullSafe(F.col("_date")), "left_semi")
            size += known.count()
            rows = rows.unionByName(known.select(*RAW_COLUMNS, F.lit(True).alias("_known")))
        tasks = 1 + size // ROWS_PER_TASK
        # Spark chooses the number of tasks for what its usual number can hold.
        many = [tasks] if tasks > int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
        distinct = rows.repartition(*many, *RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.max("_known").alias("_known"))
        return cleaning.add_trial_context(distinct.where(~F.col("_known")).drop("_known"))

    def _added(self, table: str, sums: DataFrame, held: dict[int, list[Row]]) -> DataFrame:
        """``sums`` of new events and those that ``table`` has, as one row for each key."""
        old = self._rows(table, held)
        if old is None:
            return sums
        how = {"first_event_ts": F.min, "last_event_ts": F.max}
        values = [c for c in sums.columns if c.startswith("event") or c in how]
        both = old.drop("bucket").unionByName(sums)
        return both.groupBy(*[c for c in sums.columns if c not in values]).agg(*[how.get(c, F.sum)(c).alias(c) for c in values])

    def _keep_created_at(self, goals: DataFrame, old: DataFrame | None) -> DataFrame:
        """Goals of the batch's organisations; those that it did not change may keep their ``created_at``."""
        if old is None or self.policy == "touched":
            return goals
        cols = [c for c in goals.columns if c not in (ORG, "created_at")]
        renamed = old.select(ORG, F.col("created_at").alias("_old_at"), *[F.col(c).alias(f"_old_{c}") for c in cols])
        joined = goals.join(renamed, ORG, "left")
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in cols])
        keep_old = F.col("_old_at").isNotNull() & same
        out = joined.withColumn("created_at", F.when(keep_old, F.col("_old_at")).otherwise(F.col("created_at")))
        return out.select(*goals.columns)

    @staticmethod
    def _verify(tables: dict[str, DataFrame]) -> None:
        keys = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("name"), ORG) for name, df in tables.items()])
        bad = keys.groupBy("name", ORG).count().where(F.col(ORG).isNull() | (F.col("count") > 1)).first()
        if bad:
            raise KeyViolation(f"{bad['name']}: null or repeated {ORG} after merge")

    # --- read-side views -------------------------------------------------------------

    def daily_engagement(self, max_day: int = 30) -> DataFrame:
        """Daily engagement from the maintained day counts and current organisation outcomes."""
        orgs = self.table("goals").where(F.col("converted").isNotNull()).select(ORG, "converted")
        days = self.table("day_counts").where(F.col("trial_day_int") <= max_day)
        per = days.join(orgs, ORG).groupBy("converted", "trial_day_int").agg(F.sum("event_count").cast("bigint").alias("event_count"))
        sizes = orgs.groupBy("converted").agg(F.count(F.lit(1)).alias("_n"))
        return per.join(F.broadcast(sizes), "converted").select(
            "converted", "trial_day_int", "event_count", safe_div(F.col("event_count"), F.col("_n")).alias("events_per_org")
        )
