"""Base class for pipelines that transform raw sources into gold tables."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from wattmill.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


class StagedPipeline(ABC):
    """A fixed sequence of stages, each a method that reads and overwrites stored tables.

    Stages are idempotent: they share no in-memory state and never append. An interrupted pipeline
    can therefore be rerun from the start or resumed from the stage where it stopped.
    """

    name: str
    stages: tuple[str, ...]
    tables: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.data_dir = data_dir
        self.lakehouse = Lakehouse(spark, output_dir)

    def run(
        self, start_at: str | None = None, stop_after: str | None = None
    ) -> DataFrame:
        """Run a range of stages, record table row counts and return the pipeline summary.

        By default, a run ends after `gold`. A run that stops earlier has no summary and returns
        the row counts instead.
        """
        start_idx = self._position(start_at or self.stages[0])
        gold_idx = self._position("gold")
        stop_idx = (
            self._position(stop_after) if stop_after else max(start_idx, gold_idx)
        )
        if stop_idx < start_idx:
            raise ValueError(f"Stage {stop_after!r} comes before {start_at!r}.")
        for stage in self.stages[start_idx : stop_idx + 1]:
            log.info("Running stage %s of the %s study", stage, self.name)
            getattr(self, stage)()
        row_counts = self.lakehouse.row_counts(
            filter(self.lakehouse.exists, self.tables)
        )
        stored_counts = self.lakehouse.replace(
            f"audit.{self.name}_row_counts", row_counts
        )
        return self.result() if stop_idx >= gold_idx else stored_counts

    def store_reports(self, **reports: DataFrame) -> None:
        """Overwrite the `reports.<name>` tables concurrently."""
        self.lakehouse.replace_all(
            {f"reports.{name}": df for name, df in reports.items()}
        )

    def read_bronze(self, *sources: str) -> list[DataFrame]:
        """Read stored bronze tables, in the order of `sources`."""
        return [self.lakehouse.read(f"bronze.{source}") for source in sources]

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the pipeline summary from its stored tables."""

    def _position(self, stage: str) -> int:
        if stage not in self.stages:
            raise ValueError(f"Unknown stage {stage!r}; the stages are {self.stages}.")
        return self.stages.index(stage)
