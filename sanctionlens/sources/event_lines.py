"""Typed event rows from unpacked export lines.

Fields are split on tabs only (a double quote is an ordinary character), mapped
to the 58 columns by position and typed with built-in expressions: missing
trailing fields are null, extra ones are dropped, empty ones are null, and text
that does not fit a column's type is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanctionlens.functions.parsing import empty_to_null, parse_double, parse_int
from sanctionlens.schema import EVENT_COLUMNS, EVENT_FIELDS, EXPORT_MEMBER_SUFFIX, HEADER_FIRST_FIELD


def _typed(raw: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.LongType):
        return parse_int(raw, trim=False, wide=True)
    if isinstance(data_type, T.IntegerType):
        return parse_int(raw, trim=False)
    if isinstance(data_type, T.DoubleType):
        return parse_double(raw, trim=False)
    return raw


def event_data_lines(lines: DataFrame) -> DataFrame:
    """Lines of export members, without empty lines and repeated header lines."""
    line = F.col("line")
    first_field = F.substring_index(line, "\t", 1)
    return lines.filter(
        F.col("member").endswith(EXPORT_MEMBER_SUFFIX) & (line != "") & (first_field != HEADER_FIRST_FIELD)
    )


def apply_event_schema(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed 58-column event rows from export lines; ``keep`` columns pass through."""
    fields = F.split(F.col("line"), "\t", -1)
    typed = [
        _typed(empty_to_null(F.get(fields, i)), data_type).alias(name)
        for i, (name, data_type) in enumerate(EVENT_FIELDS)
    ]
    return event_data_lines(lines).select(*typed, *(keep or []))


def read_inferred_events(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Export lines read back with column types inferred from the data.

    The data lines are landed once as tab-separated text in ``folder`` and read
    with Spark's CSV schema inference, the way an exploratory notebook reads
    raw exports; codes such as '085' come back as numbers.  Compare with
    ``apply_event_schema`` to see what inference changes.

    Spark takes the number of columns from the first line it meets, so short
    lines are landed with their missing fields empty.
    """
    missing = len(EVENT_COLUMNS) - F.size(F.split("line", "\t", -1))
    padded = F.concat("line", F.repeat(F.lit("\t"), F.greatest(missing, F.lit(0))))
    event_data_lines(lines).select(padded).write.mode("errorifexists").text(folder)
    inferred = spark.read.csv(folder, sep="\t", quote="", header=False, inferSchema=True)
    return inferred.select(*[F.col(f"_c{i}").alias(name) for i, name in enumerate(EVENT_COLUMNS)])


def read_export_files(spark: SparkSession, folder: str, name_glob: str = "*export.CSV") -> DataFrame:
    """Typed event rows from unpacked export files anywhere under ``folder``.

    Files are read as plain lines (tabs only, quotes ordinary, CR at line end
    removed) and typed like archive lines, so header lines added by repeated
    loads are dropped wherever they occur.  Adds the source file as ``path``.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", name_glob)
        .text(folder)
        .select(F.regexp_replace("value", "\r$", "").alias("line"), F.col("_metadata.file_path").alias("path"))
    )
    lines = raw.withColumn("member", F.substring_index("path", "/", -1))
    return apply_event_schema(lines, keep=["path"])


def read_export_files_inferred(
    spark: SparkSession, folder: str, landing_folder: str, name_glob: str = "*export.CSV"
) -> DataFrame:
    """Unpacked export files read with column types inferred from the data.

    Header lines are dropped before inference (a repeated header would turn
    every column into text), so the data lines are landed once in
    ``landing_folder`` and inferred there; see ``read_inferred_events``.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", name_glob)
        .text(folder)
        .select(F.regexp_replace("value", "\r$", "").alias("line"), F.lit(EXPORT_MEMBER_SUFFIX).alias("member"))
    )
    return read_inferred_events(spark, lines, landing_folder)


def read_code_lookup_file(spark: SparkSession, path: str) -> DataFrame:
    """The event-code lookup from its tab-separated text file with a header line.

    Codes stay text, so leading zeros survive.
    """
    return spark.read.csv(path, sep="\t", header=True, schema="EventCode string, EventDescription string")
