"""Structured Streaming versions of the loaders, reports and scorers.

Every stream keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off.  Sinks are written per micro-batch into a folder
named by the batch id with overwrite, so a batch that is replayed after a
failure replaces its own output instead of adding it twice.  Running aggregates
(counts per location, per day and code) live in Spark's state store and are
written out whole after each batch; their state is small because the number of
groups is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanctionlens.functions.parsing import parse_yyyymmdd
from sanctionlens.functions.sql_text import SANCTION_CODE_LIST, sql_date
from sanctionlens.learning.requests import first_receipt, score_requests, validate_requests
from sanctionlens.operators.prepare import parse_event_date, sanctions_by_code, sanctions_by_description
from sanctionlens.operators.history import HISTORY_COLUMNS, TARGET
from sanctionlens.schema import EXPORT_MEMBER_SUFFIX, LABEL, SCORING_INPUTS
from sanctionlens.sources import archives, catalog
from sanctionlens.sources.event_lines import apply_event_schema
from sanctionlens.workspace import checkpointed, read_stored

# How late a sanction event may arrive, in days after it happened, and still be counted.
LATENESS_DAYS = 7


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 64) -> DataFrame:
    """A stream of the rows of Parquet files as they land.

    ``path`` is a folder or a glob pattern; what matches may be single files or
    folders of part files.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run_to_end(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Process everything available now through ``sink``, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_dir(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={batch_id}"


def _overwrite_folder(folder: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(folder)

    return sink


# ---------------------------------------------------------------- running counts


def sanctions_by_location_stream(events: DataFrame, codes: DataFrame, checkpoint: str, folder: str) -> None:
    """Keep sanction-event counts per action location current in ``folder``."""
    rows = sanctions_by_description(events, codes)
    counts = (
        rows.filter(F.col("ActionGeo_CountryCode").isNotNull())
        .groupBy("ActionGeo_CountryCode")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    run_to_end(counts, checkpoint, _overwrite_folder(folder), mode="complete")


def daily_sanction_counts_stream(events: DataFrame, checkpoint: str, folder: str, lateness_days: int = LATENESS_DAYS) -> None:
    """Count sanction-code events per (Date, EventCode), dropping rows over a week late."""
    dated = sanctions_by_code(events).transform(parse_event_date)
    arrival = parse_yyyymmdd("DATEADDED")
    on_time = dated.filter(F.col("Date").isNotNull() & (F.col("Date") >= F.date_sub(arrival, lateness_days)))
    counts = on_time.groupBy("Date", "EventCode").agg(F.count(F.lit(1)).alias("count"))
    run_to_end(counts, checkpoint, _overwrite_folder(folder), mode="complete")


# ------------------------------------------------------------------- de-duplication


def dedupe_events_stream(events: DataFrame, checkpoint: str, folder: str) -> None:
    """Keep each event once in the table at ``folder``, as its first delivery.

    Batches are merged into the table, so a first delivery that lands after a later
    one takes its place, and a replayed batch changes nothing.
    """
    run_to_end(events, checkpoint, lambda batch, _: catalog.merge_by_id(batch, folder, latest=False))


# -------------------------------------------------------------- sanction history


def first_keys(history: DataFrame) -> DataFrame:
    """Per target country, the least (Date nulls first, GLOBALEVENTID, DATEADDED) key."""
    key = F.struct(F.col("Date").isNotNull().alias("dated"), "Date", "GLOBALEVENTID", "DATEADDED")
    return history.groupBy(TARGET).agg(F.min(key).alias("first_key"))


def flags_from_first_keys(history: DataFrame, firsts: DataFrame) -> DataFrame:
    """HadPreviousSanction from per-target first keys: 0 for exactly one first row.

    ``history`` carries a unique, stable row id ``_rid``; among the rows equal
    to their target's first key (copies of the first event), the one with the
    least id gets 0.  The pick is an aggregation, so even a huge group of
    copies is combined map-side.
    """
    key = F.struct(F.col("Date").isNotNull().alias("dated"), "Date", "GLOBALEVENTID", "DATEADDED")
    target_key = ["_tn", "_tk"]
    tagged = history.withColumns({"_tn": F.col(TARGET).isNull(), "_tk": F.coalesce(F.col(TARGET), F.lit(""))})
    firsts = firsts.select(
        F.col(TARGET).isNull().alias("_tn"), F.coalesce(F.col(TARGET), F.lit("")).alias("_tk"), "first_key"
    )
    joined = tagged.join(firsts, on=target_key, how="left")
    is_first = key == F.col("first_key")
    chosen = joined.filter(is_first).groupBy(*target_key).agg(F.min("_rid").alias("_chosen"))
    picked = joined.join(chosen, on=target_key, how="left")
    flag = F.when(is_first & (F.col("_rid") == F.col("_chosen")), 0).otherwise(1)
    return picked.select(*HISTORY_COLUMNS, flag.alias("HadPreviousSanction"))


def previous_sanction_flags_stream(events: DataFrame, checkpoint: str, folder: str) -> None:
    """Keep sanction history and per-target first keys as events stream in.

    Each batch appends its narrowed sanction rows to ``folder/history`` and
    merges its per-target first keys into ``folder/state`` (one small table per
    batch).  Flags are then read as ``flags_from_first_keys`` over the history
    and the latest state, so a late event that precedes earlier ones moves the
    first row of its target.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = sanctions_by_code(batch).transform(parse_event_date).select(*HISTORY_COLUMNS)
        rows.write.mode("overwrite").parquet(_batch_dir(f"{folder}/history", batch_id))
        mins = first_keys(spark.read.parquet(_batch_dir(f"{folder}/history", batch_id)))
        state = read_stored(spark, f"{folder}/state")
        if state is not None:
            previous = state.filter(F.col("batch_id") < batch_id)
            last = previous.agg(F.max("batch_id")).first()[0]
            if last is not None:
                prior = previous.filter(F.col("batch_id") == last).drop("batch_id")
                mins = prior.unionByName(mins).groupBy(TARGET).agg(F.min("first_key").alias("first_key"))
        mins.write.mode("overwrite").parquet(_batch_dir(f"{folder}/state", batch_id))

    run_to_end(events, checkpoint, sink)


def current_previous_sanction_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The flags as of the latest processed batch."""
    stored = spark.read.parquet(f"{folder}/history")
    # File and row position identify a stored row stably across reads.
    history = stored.select(
        *HISTORY_COLUMNS, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_rid")
    )
    state = spark.read.parquet(f"{folder}/state")
    last = state.agg(F.max("batch_id")).first()[0]
    return flags_from_first_keys(history, state.filter(F.col("batch_id") == last).drop("batch_id"))


# --------------------------------------------------------------- request scoring


_ANSWERED = "request_id bigint, received_at timestamp, batch_id bigint"


def score_requests_stream(requests: DataFrame, model: PipelineModel, checkpoint: str, folder: str) -> None:
    """Score requests as they arrive; quarantine rejects.

    Of a request's receipts the earliest counts: later ones are dropped, in whatever
    batch they come, and one that arrives out of order is answered anew.  Answers are
    read with ``current_answers``.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = first_receipt(batch)
        for answers in ("scored", "quarantine"):
            answered = read_stored(batch.sparkSession, f"{folder}/{answers}", _ANSWERED)
            if answered is not None:
                earlier = answered.filter(F.col("batch_id") != batch_id).alias("answered")
                is_retry = F.expr("answered.request_id = fresh.request_id AND answered.received_at <= fresh.received_at")
                fresh = fresh.alias("fresh").join(earlier, is_retry, "left_anti")
        # Stored once: writing the scores changes what the quarantine would be read against.
        parsed = checkpointed(validate_requests(fresh))
        results = score_requests(parsed, model).join(parsed.select("request_id", "received_at"), "request_id")
        for answers, status in (("scored", "scored"), ("quarantine", "rejected")):
            results.filter(F.col("status") == status).write.mode("overwrite").parquet(_batch_dir(f"{folder}/{answers}", batch_id))

    run_to_end(requests, checkpoint, sink)


def current_answers(spark: SparkSession, folder: str) -> DataFrame:
    """One answer per request: that to its earliest receipt."""
    answers = spark.read.parquet(f"{folder}/scored").unionByName(spark.read.parquet(f"{folder}/quarantine"))
    columns = [c for c in answers.columns if c not in ("received_at", "batch_id")]
    first = F.min_by(F.struct(*columns), F.struct("received_at", "batch_id"))
    return answers.groupBy(F.col("request_id").alias("_id")).agg(first.alias("_first")).select("_first.*")


# ---------------------------------------------------------------- archive ingest


def _unpacked_once(landed: DataFrame, unreadable: str, batch_id: int) -> DataFrame:
    """Export lines of a batch of archives, stored; those that cannot be opened are listed in ``unreadable``."""
    entries = checkpointed(archives.zip_entries(archives.export_archives(landed), EXPORT_MEMBER_SUFFIX))
    bad = entries.filter(F.col("error").isNotNull()).select("path", "error")
    bad.write.mode("overwrite").parquet(_batch_dir(unreadable, batch_id))
    return entries.filter(F.col("error").isNull()).drop("error")


def ingest_archives_stream(files: DataFrame, codes: DataFrame, checkpoint: str, table: str, unreadable: str) -> None:
    """Load each newly landed export archive into the event table ``table``.

    An archive's rows replace its own partitions, so a replayed batch loads nothing
    twice.  Unreadable archives are listed in the folder ``unreadable`` and skipped.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = catalog.event_rows_from_lines(_unpacked_once(batch, unreadable, batch_id), codes)
        catalog.publish(rows.withColumn("archive", catalog.archive_key()), table)

    run_to_end(files, checkpoint, sink)


# -------------------------------------------------------------- country outlook


_OUTLOOK_SUMS = ["events", "prediction_sum", "labelled", "actual_sum"]


def country_outlook_stream(files: DataFrame, model: PipelineModel, checkpoint: str, folder: str) -> None:
    """Keep the mean predicted score of each target country's sanction events current.

    Every batch of landed archives is scored and summed up by country, and the sums are
    added to those of the batch before; both lie in ``folder/sums``, by batch.  As a
    replayed batch starts from the same earlier sums, no file counts twice.  Archives
    that cannot be opened are listed in ``folder/unreadable``.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        events = apply_event_schema(_unpacked_once(batch, f"{folder}/unreadable", batch_id))
        usable = sanctions_by_code(events).dropna(subset=["Actor2CountryCode", *SCORING_INPUTS])
        scored = model.transform(usable.select("Actor2CountryCode", *SCORING_INPUTS, LABEL))
        sums = scored.groupBy("Actor2CountryCode").agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("prediction").alias("prediction_sum"),
            F.count(LABEL).alias("labelled"),
            F.coalesce(F.sum(LABEL), F.lit(0.0)).alias("actual_sum"),
        )
        before = _sums_before(batch.sparkSession, folder, batch_id)
        if before is not None:
            both = sums.unionByName(before)
            sums = both.groupBy("Actor2CountryCode").agg(*[F.sum(c).alias(c) for c in _OUTLOOK_SUMS])
        sums.write.mode("overwrite").parquet(_batch_dir(f"{folder}/sums", batch_id))

    run_to_end(files, checkpoint, sink)


def _sums_before(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame | None:
    """The latest stored sums, or the latest before a batch; None if there are none."""
    stored = read_stored(spark, f"{folder}/sums")
    if stored is None:
        return None
    earlier = stored if batch_id is None else stored.filter(F.col("batch_id") < batch_id)
    last = earlier.agg(F.max("batch_id")).first()[0]
    return None if last is None else earlier.filter(F.col("batch_id") == last).drop("batch_id")


def current_country_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Events, mean predicted score and mean actual score per target country, as of the latest batch."""
    return _sums_before(spark, folder).select(
        "Actor2CountryCode",
        "events",
        (F.col("prediction_sum") / F.col("events")).alias("mean_prediction"),
        "labelled",
        F.when(F.col("labelled") > 0, F.col("actual_sum") / F.col("labelled")).alias("mean_actual"),
    )


# ------------------------------------------------------------- reference SQL
# The final answer of the daily counts stream, stated in SQL over coded_events.

DAILY_SANCTION_COUNTS_SQL = f"""
SELECT Date, EventCode, count(*) AS count FROM (
  SELECT {sql_date('SQLDATE')} AS Date, {sql_date('DATEADDED')} AS arrival, EventCode
  FROM coded_events WHERE EventCode IN {SANCTION_CODE_LIST}
) WHERE Date IS NOT NULL AND Date >= arrival - INTERVAL 7 DAY
GROUP BY Date, EventCode
"""
