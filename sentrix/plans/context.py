"""What every job needs: the session, the input tables and the output lake."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sentrix.session import Lake, apply_defaults
from sentrix.sources.tables import read_table, snapshots


@dataclass
class Job:
    spark: SparkSession
    data_dir: str

    def __post_init__(self):
        apply_defaults(self.spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def snapshots(self, as_of: str | None = None) -> DataFrame:
        """Distinct snapshot rows (optionally of one date)."""
        return snapshots(self.spark, self.data_dir, as_of)

    @cached_property
    def lake(self) -> Lake:
        return Lake.for_inputs(self.spark, self.data_dir)

    def out(self, *parts: str) -> str:
        return self.lake.path(*parts)
