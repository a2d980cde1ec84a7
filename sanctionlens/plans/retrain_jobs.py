"""Keep the saved score model current as new events come in."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanctionlens.learning import model as ml
from sanctionlens.learning.store import ModelStore
from sanctionlens.operators import prepare
from sanctionlens.plans.model_jobs import DERIVED_FEATURES
from sanctionlens.schema import LABEL
from sanctionlens.sources.tables import read_events
from sanctionlens.workspace import checkpointed, new_run_dir

REPORT_SCHEMA = "model string, train_rows bigint, test_rows bigint, test_rmse double, promoted boolean"


def rows_by_arrival(events: DataFrame) -> DataFrame | None:
    """Model rows with ``part``: those added in the latest month are ``test``, those of the month before ``new``, others ``old``.

    None if the rows were added in fewer than three months.
    """
    rows = prepare.model_rows(events).drop(*DERIVED_FEATURES)
    rows = checkpointed(rows.withColumn("arrival", F.floor(F.col("DATEADDED") / 100)))
    # One row per month.
    months = sorted((r[0] for r in rows.select("arrival").distinct().collect()), reverse=True)
    if len(months) < 3:
        return None
    part = F.when(F.col("arrival") == months[0], "test").when(F.col("arrival") == months[1], "new").otherwise("old")
    return rows.withColumn("part", part).drop("arrival")


def train_first_model(rows: DataFrame, store: ModelStore) -> None:
    """Fit a model on the old rows and make it the current one."""
    store.promote(store.save(ml.fit_gbt(rows.where("part = 'old'"))))


def _rmse(model: PipelineModel, rows: DataFrame) -> float:
    error = F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2)))
    return model.transform(rows).agg(error).first()[0]


def retrain(rows: DataFrame, store: ModelStore) -> DataFrame:
    """Fit a candidate on old and new rows; it replaces the current model only if it predicts the test rows better.

    Returns one row for each of the two, with its error on the test rows.
    """
    counts = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    candidate = ml.fit_gbt(rows.where("part <> 'test'"))
    test = rows.where("part = 'test'").drop("part")
    saved_rmse, rmse = _rmse(store.load(), test), _rmse(candidate, test)
    better = rmse < saved_rmse
    if better:
        store.promote(store.save(candidate))
    report = [
        ("saved", counts["old"], counts["test"], saved_rmse, not better),
        ("candidate", counts["old"] + counts["new"], counts["test"], rmse, better),
    ]
    return rows.sparkSession.createDataFrame(report, REPORT_SCHEMA)


def retrain_score_model_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Retrain the model in the store at ``folder``, or in a new one; a store without a model gets its first one."""
    rows = rows_by_arrival(read_events(spark, data_dir))
    if rows is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    folder = folder or new_run_dir(spark, "score-models")
    if ModelStore(spark, folder).current() is None:
        train_first_model(rows, ModelStore(spark, folder))
    # As a later session would, from the folder alone.
    return retrain(rows, ModelStore(spark.newSession(), folder))
