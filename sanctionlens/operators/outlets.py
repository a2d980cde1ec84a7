"""How news outlets differ in the tone of what they report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sanctionlens.functions.parsing import empty_to_null, parse_double
from sanctionlens.operators.relations import LATEST_EVENTS_CTE
from sanctionlens.functions.sql_text import sql_double
from sanctionlens.operators.revisions import one_delivery_per_id


def outlet(url: str = "SOURCEURL") -> Column:
    """The host of an address in lower case, without port and leading ``www.``; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#:]*)", 1))
    return empty_to_null(F.regexp_replace(host, r"^www\.", ""))


def outlet_tone_bias(events: DataFrame) -> DataFrame:
    """Mean tone per outlet next to that of other outlets on the same kind of event and target.

    Events count once, by their latest delivery.  They are summed up per outlet, code and
    target first, so what is compared is one row an outlet, however many events it reports.
    """
    columns = {"outlet": outlet(), "tone": parse_double("AvgTone")}
    told = one_delivery_per_id(events).withColumns(columns).where("tone IS NOT NULL AND outlet IS NOT NULL")
    subject = ["EventCode", "Actor2CountryCode"]
    own = (
        told.dropna(subset=subject)
        .groupBy(*subject, "outlet")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("tone").alias("total"))
    )
    # The others are summed up from both sides: subtracting an outlet's own tones would leave their rounding errors.
    before = Window.partitionBy(*subject).orderBy("outlet").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*subject).orderBy(F.desc("outlet")).rowsBetween(Window.unboundedPreceding, -1)

    def of_others(name: str) -> Column:
        return F.coalesce(F.sum(name).over(before), F.lit(0)) + F.coalesce(F.sum(name).over(after), F.lit(0))

    peers = own.select("outlet", "n", "total", of_others("n").alias("peers"), of_others("total").alias("peer_total"))
    has_peers = F.col("peers") > 0
    compared = F.sum(F.when(has_peers, F.col("n")))
    return peers.groupBy("outlet").agg(
        F.sum("n").alias("events"),
        F.coalesce(compared, F.lit(0)).alias("compared"),
        (F.sum(F.when(has_peers, F.col("total"))) / compared).alias("mean_tone"),
        (F.sum(F.when(has_peers, F.col("n") * F.col("peer_total") / F.col("peers"))) / compared).alias("peer_tone"),
    )


# ------------------------------------------------------------- reference SQL
# The same in SQL over coded_events, with the peers of each event looked up one by one.

OUTLET_TONE_BIAS_SQL = LATEST_EVENTS_CTE.replace(" AND Date IS NOT NULL", "") + f"""
, told AS (
  SELECT GLOBALEVENTID AS id, EventCode AS c, Actor2CountryCode AS t, {sql_double('AvgTone')} AS tone,
    nullif(regexp_replace(lower(regexp_extract(SOURCEURL, '(?s)^.*?://([^/?#:]*)', 1)), '^www\\.', ''), '') AS outlet
  FROM latest WHERE EventCode IS NOT NULL AND Actor2CountryCode IS NOT NULL
), kept AS (SELECT * FROM told WHERE tone IS NOT NULL AND outlet IS NOT NULL),
pairs AS (
  SELECT a.id, a.outlet, a.tone, avg(b.tone) AS peer
  FROM kept a LEFT JOIN kept b ON a.c = b.c AND a.t = b.t AND a.outlet <> b.outlet GROUP BY ALL
)
SELECT outlet, count(*) AS events, count(peer) AS compared, avg(tone) FILTER (peer IS NOT NULL) AS mean_tone, avg(peer) AS peer_tone
FROM pairs GROUP BY outlet
"""
