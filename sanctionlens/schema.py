"""Names, types and constants of the news-event data model, each defined once."""

from __future__ import annotations

from pyspark.sql import types as T

# The 58 fields of a daily event export line, in file order, with the types the
# published table uses.  Codes stay strings so that leading zeros ("085") survive.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("GLOBALEVENTID", T.LongType()),
    ("SQLDATE", T.IntegerType()),
    ("MonthYear", T.IntegerType()),
    ("Year", T.IntegerType()),
    ("FractionDate", T.DoubleType()),
    ("Actor1Code", T.StringType()),
    ("Actor1Name", T.StringType()),
    ("Actor1CountryCode", T.StringType()),
    ("Actor1KnownGroupCode", T.StringType()),
    ("Actor1EthnicCode", T.StringType()),
    ("Actor1Religion1Code", T.StringType()),
    ("Actor1Religion2Code", T.StringType()),
    ("Actor1Type1Code", T.StringType()),
    ("Actor1Type2Code", T.StringType()),
    ("Actor1Type3Code", T.StringType()),
    ("Actor2Code", T.StringType()),
    ("Actor2Name", T.StringType()),
    ("Actor2CountryCode", T.StringType()),
    ("Actor2KnownGroupCode", T.StringType()),
    ("Actor2EthnicCode", T.StringType()),
    ("Actor2Religion1Code", T.StringType()),
    ("Actor2Religion2Code", T.StringType()),
    ("Actor2Type1Code", T.StringType()),
    ("Actor2Type2Code", T.StringType()),
    ("Actor2Type3Code", T.StringType()),
    ("IsRootEvent", T.IntegerType()),
    ("EventCode", T.StringType()),
    ("EventBaseCode", T.StringType()),
    ("EventRootCode", T.IntegerType()),
    ("QuadClass", T.IntegerType()),
    ("GoldsteinScale", T.DoubleType()),
    ("NumMentions", T.IntegerType()),
    ("NumSources", T.IntegerType()),
    ("NumArticles", T.IntegerType()),
    ("AvgTone", T.DoubleType()),
    ("Actor1Geo_Type", T.IntegerType()),
    ("Actor1Geo_FullName", T.StringType()),
    ("Actor1Geo_CountryCode", T.StringType()),
    ("Actor1Geo_ADM1Code", T.StringType()),
    ("Actor1Geo_Lat", T.DoubleType()),
    ("Actor1Geo_Long", T.DoubleType()),
    ("Actor1Geo_FeatureID", T.StringType()),
    ("Actor2Geo_Type", T.IntegerType()),
    ("Actor2Geo_FullName", T.StringType()),
    ("Actor2Geo_CountryCode", T.StringType()),
    ("Actor2Geo_ADM1Code", T.StringType()),
    ("Actor2Geo_Lat", T.DoubleType()),
    ("Actor2Geo_Long", T.DoubleType()),
    ("Actor2Geo_FeatureID", T.StringType()),
    ("ActionGeo_Type", T.IntegerType()),
    ("ActionGeo_FullName", T.StringType()),
    ("ActionGeo_CountryCode", T.StringType()),
    ("ActionGeo_ADM1Code", T.StringType()),
    ("ActionGeo_Lat", T.DoubleType()),
    ("ActionGeo_Long", T.DoubleType()),
    ("ActionGeo_FeatureID", T.StringType()),
    ("DATEADDED", T.LongType()),
    ("SOURCEURL", T.StringType()),
]

EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]
EVENT_TYPES: dict[str, T.DataType] = dict(EVENT_FIELDS)
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Measures that arrive as raw text in the event table and are parsed to numbers.
INT_MEASURES = ["NumMentions", "NumSources", "NumArticles", "EventRootCode"]
DOUBLE_MEASURES = ["GoldsteinScale", "AvgTone"]

# Header word that marks a column-name line inside export files and the code lookup.
HEADER_FIRST_FIELD = "GLOBALEVENTID"
LOOKUP_HEADER_CODE = "EventCode"

# The six CAMEO codes the score model treats as sanction events, by kind of action.
THREATEN_CODES = ["1312", "132"]
IMPOSE_CODES = ["163", "172"]
REFUSE_CODES = ["1241", "1244"]
SANCTION_CODES = THREATEN_CODES + IMPOSE_CODES + REFUSE_CODES

# Word whose presence (case-sensitive) in a code description marks a sanction
# event for the reports.
SANCTION_TERM = "sanction"

# QuadClass values of verbal and material conflict.
VERBAL_CONFLICT_CLASS = 3
MATERIAL_CONFLICT_CLASS = 4

# Model label and the ten model features, in vector order.
LABEL = "GoldsteinScale"
FEATURES = [
    "EventRootCode",
    "NumMentions",
    "NumSources",
    "NumArticles",
    "AvgTone",
    "SanctionActionImpose",
    "SanctionActionThreaten",
    "TotalMediaCoverage",
    "VerbalConflict",
    "MaterialConflict",
]

# The seven raw inputs a scoring request must carry, in validation order.
SCORING_INPUTS = [
    "EventCode",
    "EventRootCode",
    "QuadClass",
    "NumMentions",
    "NumSources",
    "NumArticles",
    "AvgTone",
]

# Daily archive file names: YYYYMMDD.<kind>.<CSV|csv>.zip
ARCHIVE_NAME_PATTERN = r"(\d{8})\.(export|gkg|gkgcounts)\.(CSV|csv)\.zip"
EXPORT_ARCHIVE_PATTERN = r"(\d{8})\.export\.(CSV|csv)\.zip"
GKG_ARCHIVE_PATTERN = r"(\d{8})\.(gkg|gkgcounts)\.(CSV|csv)\.zip"
EXPORT_MEMBER_SUFFIX = "export.CSV"

# Links on an index page: the captured href of every <a ... href=...> tag.
LINK_PATTERN = r"(?i)<a\s[^>]*?href\s*=\s*[\"']?([^\"'\s>]+)"
