"""The layered model of one data folder, built lazily and shared within a query.

Each property is a DataFrame defined once. Events themselves are never stored: a query reads
them once, sums them, and keeps only those totals in the shared checkpoint folder, where the
rollup, the organisation facts and everything above them read them. The stored totals also
bound what a lost executor costs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.config import ACTIVITY, TrialSpec
from trialscope.operators import cleaning, marts, rollups
from trialscope.sources.storage import cut_lineage
from trialscope.sources.tables import read_raw_events, read_spec


class TrialData:
    """Raw export, clean events, staging, rollups and marts for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, spec: TrialSpec | None = None, as_of=None,
                 raw: DataFrame | None = None, clean: DataFrame | None = None):
        """``raw`` replaces the export read from ``data_dir``; ``clean`` is an already
        cleaned event table (for example the cleaning job's output), which skips parsing
        and de-duplication altogether."""
        self.spark = spark
        self.data_dir = data_dir
        self._spec = spec
        self.as_of = as_of
        self._raw = raw
        if clean is not None:
            self.__dict__["clean"] = clean

    def using(self, **layers: DataFrame) -> "TrialData":
        """A copy whose named layers (``clean``, ``rollup``, ``orgs``, ...) are the given
        frames, typically stored copies; layers built on top of them derive from them."""
        copy = TrialData(self.spark, self.data_dir, spec=self.spec, as_of=self.as_of, raw=self._raw)
        for name, frame in layers.items():
            if not isinstance(getattr(type(copy), name, None), cached_property):
                raise AttributeError(f"unknown layer {name!r}")
            copy.__dict__[name] = frame
        return copy

    @cached_property
    def spec(self) -> TrialSpec:
        return self._spec or read_spec(self.spark, self.data_dir)

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else read_raw_events(self.spark, self.data_dir)

    @cached_property
    def parsed(self) -> DataFrame:
        return cleaning.parse_times(self.raw)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_events(self.raw)

    @cached_property
    def stg(self) -> DataFrame:
        return cleaning.stage_events(self.clean, self.spec)

    @cached_property
    def totals(self) -> DataFrame:
        return cut_lineage(rollups.event_totals(self.clean))

    @cached_property
    def days(self) -> DataFrame:
        return cut_lineage(rollups.day_totals(self.clean))

    @cached_property
    def activities(self) -> DataFrame:
        """Every activity name of clean events, those without an organisation included."""
        return self.totals.where(F.col(ACTIVITY).isNotNull()).select(ACTIVITY).distinct()

    @cached_property
    def rollup(self) -> DataFrame:
        return rollups.activity_rollup(self.totals)

    @cached_property
    def facts(self) -> DataFrame:
        return rollups.org_facts(self.totals)

    @cached_property
    def orgs(self) -> DataFrame:
        return rollups.org_summary(self.rollup, self.facts)

    @cached_property
    def counts(self) -> DataFrame:
        return rollups.org_activity_counts(self.rollup, self.facts, self.spec)

    @cached_property
    def goals(self) -> DataFrame:
        return marts.mart_trial_goals(self.counts, self.spec, self.as_of)

    @cached_property
    def activation(self) -> DataFrame:
        return marts.mart_trial_activation(self.goals, self.spec)
