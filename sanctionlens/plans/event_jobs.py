"""Jobs over the coded event table: typing, selections, reports and history.

Each job takes a session and the folder holding the workload's Parquet tables
and returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sanctionlens.functions import derived
from sanctionlens.learning import forecast
from sanctionlens.operators import actors, approx, history, hotspots, outlets, prepare, quality, relations, reports
from sanctionlens.sources.tables import read_code_table, read_events
from sanctionlens.workspace import new_run_dir

ID_COLUMNS = ["GLOBALEVENTID", "DATEADDED"]


def _sanction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sanction_rows(read_events(spark, data_dir), read_code_table(spark, data_dir))


# ------------------------------------------------------------------- typed columns


def cast_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_events(spark, data_dir).transform(prepare.cast_measures)
    return events.select(
        *ID_COLUMNS,
        "GoldsteinScale",
        "AvgTone",
        "NumMentions",
        "NumSources",
        "NumArticles",
        "EventRootCode",
    )


def parse_event_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_events(spark, data_dir).transform(prepare.parse_event_date)
    return events.select(*ID_COLUMNS, "SQLDATE", "Date")


def sanction_action_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir).select(
        *ID_COLUMNS,
        "EventCode",
        derived.sanction_impose_flag().alias("SanctionActionImpose"),
        derived.sanction_threaten_flag().alias("SanctionActionThreaten"),
    )


def total_media_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_events(spark, data_dir).transform(prepare.cast_measures)
    return events.select(*ID_COLUMNS, derived.total_media_coverage().alias("TotalMediaCoverage"))


def conflict_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir).select(
        *ID_COLUMNS,
        "QuadClass",
        derived.verbal_conflict_flag().alias("VerbalConflict"),
        derived.material_conflict_flag().alias("MaterialConflict"),
    )


# ----------------------------------------------------------------- row selections


def load_code_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.load_code_lookup(read_code_table(spark, data_dir))


def enrich_with_descriptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.enrich_with_descriptions(
        read_events(spark, data_dir), read_code_table(spark, data_dir)
    )


def sanctions_by_description_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = prepare.sanctions_by_description(
        read_events(spark, data_dir), read_code_table(spark, data_dir)
    )
    return rows.select(*ID_COLUMNS, "EventCode", "EventDescription")


def sanctions_by_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_events(spark, data_dir).transform(prepare.sanctions_by_code)
    return rows.select(*ID_COLUMNS, "EventCode")


def with_both_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_events(spark, data_dir).transform(prepare.with_both_countries)
    return rows.select(*ID_COLUMNS, "Actor1CountryCode", "Actor2CountryCode")


def actor_country_events_job(spark: SparkSession, data_dir: str, country: str = "RUS") -> DataFrame:
    rows = prepare.for_actor_country(read_events(spark, data_dir), country)
    return rows.select(*ID_COLUMNS, "Year", "AvgTone")


def labelled_model_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.labelled_model_rows(read_events(spark, data_dir))


# ------------------------------------------------------------------------ reports


def sanctions_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sanctions_by_location(_sanction_rows(spark, data_dir))


def sanctions_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sanctions_by_year(_sanction_rows(spark, data_dir))


def tone_by_source_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tone_by_source_country(_sanction_rows(spark, data_dir))


def key_actors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.key_actors(_sanction_rows(spark, data_dir))


def country_tone_by_year_job(spark: SparkSession, data_dir: str, country: str = "RUS") -> DataFrame:
    return reports.country_tone_by_year(_sanction_rows(spark, data_dir), country)


def actor_pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.actor_pair_counts(_sanction_rows(spark, data_dir))


def actor_pair_degrees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.actor_pair_degrees(_sanction_rows(spark, data_dir))


def quadclass_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quadclass_by_year(_sanction_rows(spark, data_dir))


def media_attention_by_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.media_attention_by_code(_sanction_rows(spark, data_dir))


def goldstein_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.goldstein_by_country(_sanction_rows(spark, data_dir))


def top_sanction_locations_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return reports.top_sanction_locations(_sanction_rows(spark, data_dir), k)


def most_sanctioned_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Which country is most affected by sanctions?' as the top action location."""
    return reports.most_sanctioned_country(_sanction_rows(spark, data_dir))


def sanction_report_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sanction_report_suite(_sanction_rows(spark, data_dir))


def country_sanction_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_sanction_profile(read_events(spark, data_dir))


def monthly_sanction_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sanction_trend(read_events(spark, data_dir))


def sanction_code_mix_by_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sanction_code_mix_by_target(read_events(spark, data_dir))


def sanction_dataset_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sanction_dataset_shape(read_events(spark, data_dir))


def event_lateness_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.event_lateness_by_day(read_events(spark, data_dir))


# ---------------------------------------------------------------- sketches, top-k


def approx_tone_quantiles_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_tone_quantiles_by_country(_sanction_rows(spark, data_dir))


def approx_distinct_sources_by_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_sources_by_target(read_events(spark, data_dir))


def approx_top_actor_pairs_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return approx.approx_top_actor_pairs(_sanction_rows(spark, data_dir), k)


# ------------------------------------------------------------------- data quality


def validate_event_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that break the file rules; returns the stored quarantine."""
    _, quarantined = quality.split_by_rules(read_events(spark, data_dir))
    target = new_run_dir(spark, "quarantine-events")
    quarantined.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("GLOBALEVENTID", "source_file", "reasons")


def repeated_event_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_event_report(read_events(spark, data_dir))


def unknown_event_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_event_codes(read_events(spark, data_dir), read_code_table(spark, data_dir))


# ------------------------------------------------------------------------ history


def previous_sanction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.previous_sanction(read_events(spark, data_dir))


def had_previous_sanction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.had_previous_sanction(read_events(spark, data_dir))


def sanction_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.sanction_timeline(read_events(spark, data_dir))


def sanction_escalations_by_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.sanction_escalations_by_target(read_events(spark, data_dir))


def target_sanction_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.target_sanction_streaks(read_events(spark, data_dir))


# -------------------------------------------------------------- countries and actors


def relations_around_sanctions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.relations_around_sanctions(read_events(spark, data_dir))


def sanction_surges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.sanction_surges(read_events(spark, data_dir))


def threat_follow_through_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.threat_follow_through(read_events(spark, data_dir))


def actor_influence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return actors.actor_influence(reports.actor_pair_counts(_sanction_rows(spark, data_dir)))


def resolve_actor_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return actors.resolve_actor_names(read_events(spark, data_dir))


def forecast_monthly_sanctions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_monthly_sanctions(read_events(spark, data_dir))


def sanction_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots.sanction_hotspots(read_events(spark, data_dir), read_code_table(spark, data_dir))


def outlet_tone_bias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlets.outlet_tone_bias(read_events(spark, data_dir))
