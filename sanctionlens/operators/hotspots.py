"""Areas of nearby cities in which many sanction events take place."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanctionlens.operators.components import connected_components
from sanctionlens.operators.prepare import parse_event_date
from sanctionlens.operators.revisions import one_delivery_per_id
from sanctionlens.workspace import checkpointed

EARTH_RADIUS_KM = 6371.0
NEAR_KM = 50.0
BUSY_EVENTS = 5
# How often cubes are cut to a quarter of their edge before single places are compared.
CUTS = 6
# Types of places that are cities, in and outside the United States.
CITY_TYPES = [3, 4]


def _edge(km: float) -> float:
    """Edge of the largest cube, a little less even, in which no two places are more than ``km`` apart."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2) * 0.999 / math.sqrt(3)


def _cube(edge: float) -> Column:
    """The cube in which a place lies; cubes know no date line and no poles."""
    lat, lon = F.radians("lat"), F.radians("lon")
    at = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return F.array(*[F.floor(x * EARTH_RADIUS_KM / edge) for x in at])


def _with_cubes_around(rows: DataFrame) -> DataFrame:
    """Each row once for every cube ``around`` that may hold places near those in its ``cube``."""
    steps = F.array(*[F.array(*map(F.lit, step)) for step in itertools.product(range(-2, 3), repeat=3)])
    moved = F.zip_with("cube", "step", lambda x, step: x + step)
    return rows.withColumn("step", F.explode(steps)).withColumn("around", moved).drop("step")


def _distance_km() -> Column:
    """Distance along the surface between the places ``lat, lon`` and ``to_lat, to_lon``."""
    lat, to_lat = F.radians("lat"), F.radians("to_lat")
    half = F.pow(F.sin((to_lat - lat) / 2), 2) + F.cos(lat) * F.cos(to_lat) * F.pow(
        F.sin(F.radians(F.col("to_lon") - F.col("lon")) / 2), 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _busy_places(places: DataFrame, km: float, busy: int) -> DataFrame:
    """Places with ``busy`` events at most ``km`` away.

    Where a cube alone holds that many, all its places are busy.  Only the others, less than
    ``busy`` in a cube, are compared with the places around them.
    """
    placed = places.join(places.groupBy("cube").agg(F.sum("n").alias("total")), "cube")
    few = placed.where(F.col("total") < busy)
    to = places.select(F.col("cube").alias("around"), "n", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"))
    near = _with_cubes_around(few.select("node", "lat", "lon", "cube")).join(to, "around").where(_distance_km() <= km)
    crowded = near.groupBy("node").agg(F.sum("n").alias("near")).where(F.col("near") >= busy)
    return placed.where(F.col("total") >= busy).unionByName(few.join(crowded.select("node"), "node", "left_semi")).drop("total")


def _linked_cubes(places: DataFrame, km: float) -> DataFrame:
    """Pairs ``a, b`` of cubes that hold places at most ``km`` apart.

    One place of each cube is compared first.  Where that leaves it open, the cubes are cut
    into smaller ones, and those that may be near enough are compared in the same way.  So
    many places in two cubes are not compared each with each.
    """
    edge, whole, linked = _edge(km), _cube(_edge(km)), None
    cubes = places.select("cube").distinct()
    pairs = _with_cubes_around(cubes).join(cubes.select(F.col("cube").alias("around")), "around").where("cube < around")
    pairs = pairs.select(F.col("cube").alias("a"), F.col("around").alias("b"), F.col("cube").alias("of_a"), F.col("around").alias("of_b"))
    for cuts in range(CUTS + 1):
        # After the last cut, places themselves are compared.
        part, spread = (_cube(edge), 2.02 * math.sqrt(3) * edge) if cuts < CUTS else (F.array("node"), 0.0)
        parts = places.groupBy("cube", whole.alias("whole"), part.alias("part")).agg(F.min_by(F.struct("lat", "lon"), "node").alias("at"))
        of_a = parts.select(F.col("cube").alias("a"), F.col("whole").alias("of_a"), F.col("part").alias("part_a"), "at.lat", "at.lon")
        of_b = parts.select(
            F.col("cube").alias("b"), F.col("whole").alias("of_b"), F.col("part").alias("part_b"),
            F.col("at.lat").alias("to_lat"), F.col("at.lon").alias("to_lon"),
        )
        compared = pairs.join(of_a, ["a", "of_a"]).join(of_b, ["b", "of_b"]).withColumn("apart", _distance_km())
        compared = checkpointed(compared.where(F.col("apart") <= km + spread).select("a", "b", "part_a", "part_b", "apart"))
        found = compared.where(F.col("apart") <= km).select("a", "b").distinct()
        linked = found if linked is None else linked.unionByName(found)
        pairs = compared.join(found, ["a", "b"], "left_anti").select("a", "b", F.col("part_a").alias("of_a"), F.col("part_b").alias("of_b"))
        if cuts == CUTS or pairs.isEmpty():
            return linked
        whole, edge = part, edge / 4


def sanction_hotspots(events: DataFrame, codes: DataFrame, km: float = NEAR_KM, busy: int = BUSY_EVENTS) -> DataFrame:
    """Group events in cities into hotspots by density (DBSCAN).

    An event is busy if ``busy`` events, itself included, lie within ``km`` of it; busy
    events within ``km`` of each other share a hotspot.  Events at one place are summed up
    first, and places are put into cubes so small that all in one cube are near each other.
    """
    sanction_codes = codes.where(F.col("EventDescription").contains("sanction")).select("EventCode").distinct()
    in_cities = F.col("ActionGeo_Type").isin(CITY_TYPES)
    on_map = F.col("ActionGeo_Lat").between(-90, 90) & F.col("ActionGeo_Long").between(-180, 180)
    located = one_delivery_per_id(events).where(in_cities & on_map).join(sanction_codes, "EventCode", "left_semi")
    named = checkpointed(
        located.transform(parse_event_date)
        .groupBy(
            F.col("ActionGeo_Lat").alias("lat"),
            F.col("ActionGeo_Long").alias("lon"),
            F.col("ActionGeo_FullName").alias("name"),
            F.col("ActionGeo_CountryCode").alias("country"),
        )
        .agg(
            F.min("GLOBALEVENTID").alias("id"),
            F.count(F.lit(1)).alias("n"),
            F.min("Date").alias("first_date"),
            F.max("Date").alias("last_date"),
        )
    )
    # A place goes by the smallest id of its events, and so does a hotspot.
    places = checkpointed(named.groupBy("lat", "lon").agg(F.min("id").alias("node"), F.sum("n").alias("n")))
    crowded = checkpointed(_busy_places(places.withColumn("cube", _cube(_edge(km))), km, busy))
    # Busy places in one cube are near each other, so they go together by the smallest of them.
    groups = checkpointed(crowded.groupBy("cube").agg(F.min("node").alias("first")))
    links = _linked_cubes(crowded, km)
    for end, cube in (("u", "a"), ("v", "b")):
        links = links.join(groups.select(F.col("cube").alias(cube), F.col("first").alias(end)), cube)
    linked = connected_components(links.select("u", "v")).withColumnRenamed("node", "first")
    members = (
        crowded.join(groups, "cube")
        .join(linked, "first", "left")
        .select("node", F.coalesce("component", "first").alias("hotspot_id"))
    )
    by_name = (
        named.join(places.drop("n"), ["lat", "lon"])
        .join(members, "node")
        .groupBy("hotspot_id", "name")
        .agg(
            F.sum("n").alias("n"),
            F.collect_set("country").alias("countries"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    most_frequent = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("rank"), "name")))
    return by_name.groupBy("hotspot_id").agg(
        F.sum("n").alias("events"),
        most_frequent["name"].alias("place"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("countries")))).alias("countries"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
