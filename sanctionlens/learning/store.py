"""Saved versions of a model, of which one is current."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sanctionlens.workspace import read_stored


class ModelStore:
    """Keeps every version of a model in a folder of its own, and a log of which became current.

    A version is saved whole before the log names it, and a log entry is one file that
    appears at once.  So whenever a run stops, later sessions find one whole model: the
    old or the new one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")

    def save(self, model: PipelineModel) -> str:
        """Save a new version without making it current; returns its name."""
        version = uuid.uuid4().hex[:12]
        model.write().save(f"{self._folder}/versions/{version}")
        return version

    def promote(self, version: str) -> None:
        """Make a saved version the current one."""
        entry = self._spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("promoted_at"))
        entry.coalesce(1).write.mode("append").parquet(f"{self._folder}/current")

    def current(self) -> str | None:
        """The version that was promoted last, or None."""
        log = read_stored(self._spark, f"{self._folder}/current", "version string, promoted_at timestamp")
        return None if log is None else log.agg(F.max_by("version", "promoted_at")).first()[0]

    def load(self) -> PipelineModel:
        """The current model, for the session that the store was opened with."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no model was promoted in {self._folder}")
        return PipelineModel.read().session(self._spark).load(f"{self._folder}/versions/{version}")
