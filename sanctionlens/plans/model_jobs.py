"""Jobs that prepare model rows, split them by time, and train, tune and apply models.

Training always computes from the current events and saves the final model to a
lasting folder.  Scoring loads the model from there, in the same session or a
later one; it trains only if no model was saved for these events yet.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanctionlens.learning import model as ml
from sanctionlens.learning import explain, requests
from sanctionlens.functions.sql_text import SANCTION_CODE_LIST, sql_date, sql_double, sql_int
from sanctionlens.operators import history, metrics, prepare, split
from sanctionlens.operators.prepare import MODEL_ROWS_CTE
from sanctionlens.schema import FEATURES, LABEL, SCORING_INPUTS
from sanctionlens.sources.tables import read_events, read_scoring_requests
from sanctionlens.workspace import new_run_dir, read_stored

log = logging.getLogger(__name__)


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """The lasting folder of the score model for the events in ``data_dir``.

    It lies under ``spark.sanctionlens.models.dir``, or else in the warehouse, and
    is named after the rows the model learns from, so new events mean a new model.
    """
    columns = ["GLOBALEVENTID", "SQLDATE", "EventCode", "DATEADDED", *SCORING_INPUTS[1:], LABEL]
    rows = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns])
    seen = prepare.sanctions_by_code(read_events(spark, data_dir)).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.pmod(rows, F.lit(1 << 31))), F.lit(0)).alias("sum")
    )
    mark = seen.first()
    root = spark.conf.get("spark.sanctionlens.models.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/models"
    return f"{root.rstrip('/')}/goldstein-{mark['n']}-{mark['sum']:x}"


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with their time split, stored once in the checkpoint folder."""
    return split.chronological_split(prepare.model_rows(read_events(spark, data_dir)))


# ------------------------------------------------------------------ model inputs


def model_feature_table(events: DataFrame) -> DataFrame:
    """Sanction events with target history and typed features, before null filtering."""
    rows = prepare.sanctions_by_code(events).transform(prepare.parse_event_date)
    flagged = history.with_sanction_history(
        rows.select(
            *history.HISTORY_COLUMNS,
            "Actor1CountryCode",
            "GoldsteinScale",
            "EventRootCode",
            "NumMentions",
            "NumSources",
            "NumArticles",
            "AvgTone",
            "QuadClass",
        )
    )
    kept = (
        flagged.transform(prepare.with_both_countries)
        .transform(prepare.cast_measures)
        .filter(F.col(LABEL).isNotNull())
        .transform(prepare.add_model_features)
    )
    return kept.select(
        "GLOBALEVENTID",
        "DATEADDED",
        "Date",
        "Actor2CountryCode",
        "EventCode",
        "HadPreviousSanction",
        *FEATURES,
        LABEL,
    )


def model_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and return it as stored."""
    target = new_run_dir(spark, "feature-table")
    model_feature_table(read_events(spark, data_dir)).write.parquet(target)
    return spark.read.parquet(target)


def assemble_features(events: DataFrame) -> tuple[DataFrame, int]:
    """Model rows with the ten features packed in order, and how many rows lacked one."""
    labelled = prepare.labelled_model_rows(events).transform(prepare.add_model_features)
    complete = F.lit(True)
    for name in FEATURES:
        complete = complete & F.col(name).isNotNull()
    counts = labelled.agg(F.count_if(~complete).alias("left_out")).first()
    packed = labelled.filter(complete).select(
        "GLOBALEVENTID",
        "DATEADDED",
        "Date",
        F.array(*[F.col(n).cast("double") for n in FEATURES]).alias("features"),
        LABEL,
    )
    return packed, int(counts["left_out"])


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    packed, left_out = assemble_features(read_events(spark, data_dir))
    log.info("assemble_features: %d model rows left out for a null feature", left_out)
    return packed


# --------------------------------------------------------------------- the split


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("GLOBALEVENTID", "DATEADDED", "Date", "split")


def split_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.split_sizes(split_rows(spark, data_dir))


def holdout_remainder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.holdout_remainder(split_rows(spark, data_dir))


def absolute_percentage_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.absolute_percentage_errors(split_rows(spark, data_dir))


def mean_predictor_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.mean_predictor_rmse(split_rows(spark, data_dir))


def mean_predictor_mape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.mean_predictor_mape(split_rows(spark, data_dir))


# ---------------------------------------------------------------------- training


DERIVED_FEATURES = FEATURES[5:]


def _part(rows: DataFrame, name: str) -> DataFrame:
    """One part of the split with raw inputs only; the pipeline derives the rest."""
    return rows.filter(F.col("split") == name).drop(*DERIVED_FEATURES)


def _test_report(model: PipelineModel, rows: DataFrame) -> dict:
    scored = model.transform(_part(rows, "test"))
    summary = metrics.error_summary(scored).first()
    return summary.asDict()


def _fit_report(spark: SparkSession, rows: DataFrame, name: str, model: PipelineModel) -> DataFrame:
    """Part sizes, the model's test RMSE and the train-mean test RMSE from one aggregation."""
    mean = metrics.train_mean(rows)
    scored = model.transform(rows.drop(*DERIVED_FEATURES)).withColumn("_mean", F.lit(mean).cast("double"))
    is_test = F.col("split") == "test"
    error = F.when(is_test, F.pow(F.col(LABEL) - F.col("prediction"), 2))
    mean_error = F.when(is_test, F.pow(F.col(LABEL) - F.col("_mean"), 2))
    summary = scored.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.sqrt(F.avg(error)).alias("test_rmse"),
        F.sqrt(F.avg(mean_error)).alias("mean_rmse"),
    )
    return summary.select(F.lit(name).alias("model"), "train_rows", "test_rows", "test_rmse", "mean_rmse")


def fit_linear_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_rows(spark, data_dir)
    return _fit_report(spark, rows, "linear", ml.fit_linear(_part(rows, "train")))


def fit_gbt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_rows(spark, data_dir)
    s = ml.SAVED_GBT_SETTINGS
    model = ml.fit_gbt(_part(rows, "train"), s["maxDepth"], s["maxIter"], s["stepSize"])
    return _fit_report(spark, rows, "gbt", model)


_CANDIDATE_SCHEMA = "max_depth int, max_iter int, step_size double, mean_cv_rmse double, is_best boolean"


def tuning_table(rows: DataFrame) -> DataFrame:
    """Cross-validation RMSE of every candidate on the validation part of ``rows``."""
    result = ml.tune_gbt(_part(rows, "validation"))
    records = [
        (c["maxDepth"], c["maxIter"], float(c["stepSize"]), c["mean_cv_rmse"], c is result.best)
        for c in result.candidates
    ]
    return rows.sparkSession.createDataFrame(records, _CANDIDATE_SCHEMA)


def tune_gbt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning_table(split_rows(spark, data_dir))


def best_settings(rows: DataFrame) -> dict:
    best = tuning_table(rows).filter("is_best").first()
    return {"maxDepth": best["max_depth"], "maxIter": best["max_iter"], "stepSize": best["step_size"]}


def refit_best(rows: DataFrame, settings: dict, part: str = "train") -> PipelineModel:
    return ml.fit_gbt(_part(rows, part), settings["maxDepth"], settings["maxIter"], settings["stepSize"])


def refit_best_gbt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_rows(spark, data_dir)
    settings = best_settings(rows)
    model = refit_best(rows, settings)
    model.write().overwrite().save(new_run_dir(spark, "refit-gbt-model"))
    test = _test_report(model, rows)
    return spark.createDataFrame(
        [(settings["maxDepth"], settings["maxIter"], float(settings["stepSize"]), test["rmse"],
          test["MAPE"], test["mape_rows"])],
        "max_depth int, max_iter int, step_size double, test_rmse double, test_mape double, "
        "mape_rows bigint",
    )


def train_goldstein_model(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Fit the linear baseline, tune the trees, refit the winner, save it to ``folder``.

    Returns the test errors of each model.
    """
    rows = split_rows(spark, data_dir)
    linear = ml.fit_linear(_part(rows, "train"))
    settings = best_settings(rows)
    # The tuned model is the winner refitted on the whole validation part, at the same time as the final one.
    with ThreadPoolExecutor(max_workers=2) as pool:
        tuned, final = pool.map(lambda part: refit_best(rows, settings, part), ("validation", "train"))
    final.write().overwrite().save(folder)
    report = []
    for name, model in (("linear", linear), ("tuned", tuned), ("final", final)):
        test = _test_report(model, rows)
        report.append((name, test["rmse"], test["MAPE"], test["mape_rows"]))
    schema = "model string, test_rmse double, test_mape double, mape_rows bigint"
    return spark.createDataFrame(report, schema)


def train_goldstein_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_goldstein_model(spark, data_dir, model_dir(spark, data_dir))


def saved_model_dir(spark: SparkSession, data_dir: str) -> str:
    """The folder of the saved model for ``data_dir``; trained and saved first if there is none."""
    folder = model_dir(spark, data_dir)
    if read_stored(spark, f"{folder}/stages/*/data") is None:
        train_goldstein_model(spark, data_dir, folder)
    return folder


def goldstein_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved model for ``data_dir``, loaded."""
    return PipelineModel.load(saved_model_dir(spark, data_dir))


def model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the refitted model before saving and after loading in a new session."""
    rows = split_rows(spark, data_dir)
    model = refit_best(rows, best_settings(rows))
    folder = new_run_dir(spark, "roundtrip-model")
    model.write().save(folder)
    test = _part(rows, "test")
    # The first prediction is kept as a column; the loaded model then scores the
    # same rows without their label, so both predictions sit on one row.
    before = model.transform(test).select(
        "GLOBALEVENTID", "DATEADDED", *SCORING_INPUTS, F.col("prediction").alias("prediction_before")
    )
    loaded = PipelineModel.read().session(spark.newSession()).load(folder)
    after = loaded.transform(before)
    return after.select(
        "GLOBALEVENTID", "DATEADDED", "prediction_before", F.col("prediction").alias("prediction_after")
    )


def score_events(events: DataFrame, model: PipelineModel) -> tuple[DataFrame, DataFrame]:
    """Score every event whose seven raw inputs parse; also return the left-out count."""
    typed = events.transform(prepare.cast_measures)
    usable = F.lit(True)
    for name in SCORING_INPUTS:
        usable = usable & F.col(name).isNotNull()
    scored = model.transform(typed.filter(usable).select("GLOBALEVENTID", "DATEADDED", *SCORING_INPUTS, LABEL))
    left_out = typed.agg(F.count_if(~usable).alias("left_out"))
    return scored.select("GLOBALEVENTID", "DATEADDED", "prediction", LABEL), left_out


def score_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model = goldstein_model(spark, data_dir)
    scored, left_out = score_events(read_events(spark, data_dir), model)
    log.info("score_events: %d rows left out for a missing input", left_out.first()["left_out"])
    return scored


# ------------------------------------------------------------- scoring requests


def parse_scoring_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests in one pass, stored by validity; ``valid=false`` is the quarantine."""
    parsed = requests.parse_scoring_requests(read_scoring_requests(spark, data_dir))
    folder = new_run_dir(spark, "parsed-requests")
    parsed.write.partitionBy("valid").parquet(folder)
    stored = spark.read.parquet(folder).withColumn("valid", F.col("valid").cast("boolean"))
    return stored.select(*requests.REQUEST_COLUMNS)


def score_request_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.score_request_batch(
        read_scoring_requests(spark, data_dir),
        saved_model_dir(spark, data_dir),
        new_run_dir(spark, "scored-requests"),
    )


def explain_request_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each feature in the prediction of every usable request, against the mean of the train rows."""
    model = goldstein_model(spark, data_dir)
    train = split_rows(spark, data_dir).where("split = 'train'")
    means = train.agg(*[F.coalesce(F.avg(name), F.lit(0.0)).alias(name) for name in FEATURES]).first()
    parsed = requests.parse_scoring_requests(read_scoring_requests(spark, data_dir)).where("valid")
    return explain.explain_predictions(prepare.add_model_features(parsed), "request_id", list(means), model)


# ------------------------------------------------------------- reference SQL
# Feature rows stated in SQL over coded_events, for checking in DuckDB.

MODEL_FEATURE_TABLE_SQL = f"""
WITH h AS (
  SELECT *, {sql_date('SQLDATE')} AS Date FROM coded_events WHERE EventCode IN {SANCTION_CODE_LIST}
), f AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY Actor2CountryCode
                                         ORDER BY Date NULLS FIRST, GLOBALEVENTID, DATEADDED) = 1
                 THEN 0 ELSE 1 END AS HadPreviousSanction
  FROM h
), t AS (
  SELECT GLOBALEVENTID, DATEADDED, Date, Actor2CountryCode, EventCode, HadPreviousSanction,
    {sql_int('EventRootCode')} AS EventRootCode, {sql_int('NumMentions')} AS NumMentions,
    {sql_int('NumSources')} AS NumSources, {sql_int('NumArticles')} AS NumArticles,
    {sql_double('AvgTone')} AS AvgTone, QuadClass, {sql_double('GoldsteinScale')} AS GoldsteinScale
  FROM f WHERE Actor1CountryCode IS NOT NULL AND Actor2CountryCode IS NOT NULL
)
SELECT GLOBALEVENTID, DATEADDED, Date, Actor2CountryCode, EventCode, HadPreviousSanction, EventRootCode,
  NumMentions, NumSources, NumArticles, AvgTone,
  CASE WHEN EventCode IN ('163', '172') THEN 1 ELSE 0 END AS SanctionActionImpose,
  CASE WHEN EventCode IN ('1312', '132') THEN 1 ELSE 0 END AS SanctionActionThreaten,
  CAST(NumMentions AS BIGINT) + NumSources + NumArticles AS TotalMediaCoverage,
  CASE WHEN QuadClass = 3 THEN 1 ELSE 0 END AS VerbalConflict,
  CASE WHEN QuadClass = 4 THEN 1 ELSE 0 END AS MaterialConflict,
  GoldsteinScale
FROM t WHERE GoldsteinScale IS NOT NULL
"""

ASSEMBLE_FEATURES_SQL = MODEL_ROWS_CTE + """
SELECT GLOBALEVENTID, DATEADDED, Date,
  [CAST(EventRootCode AS DOUBLE), NumMentions, NumSources, NumArticles, AvgTone,
   CASE WHEN EventCode IN ('163', '172') THEN 1 ELSE 0 END,
   CASE WHEN EventCode IN ('1312', '132') THEN 1 ELSE 0 END,
   CAST(NumMentions AS BIGINT) + NumSources + NumArticles,
   CASE WHEN QuadClass = 3 THEN 1 ELSE 0 END,
   CASE WHEN QuadClass = 4 THEN 1 ELSE 0 END]::DOUBLE[] AS features,
  GoldsteinScale
FROM m
"""


def score_drift_by_month(events: DataFrame, model: PipelineModel) -> DataFrame:
    """Per event month of the model rows: rows, mean label, mean prediction and RMSE.

    A month whose error or mean gap grows shows the saved model drifting away
    from recent events.  One scoring pass and one aggregation by month.
    """
    rows = prepare.model_rows(events).filter(F.col("Date").isNotNull()).drop(*DERIVED_FEATURES)
    scored = model.transform(rows)
    return scored.groupBy(F.trunc("Date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(LABEL).alias("mean_label"),
        F.avg("prediction").alias("mean_prediction"),
        F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2))).alias("rmse"),
    )


def score_drift_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_drift_by_month(read_events(spark, data_dir), goldstein_model(spark, data_dir))
