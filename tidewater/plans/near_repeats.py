"""Which offenses draw another of their kind nearby soon afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.crime_profile import load_incidents

EARTH_METRES = 6_371_000
NEAR_METRES = 200
SOON_SECONDS = 14 * 86_400
# Edges of the blocks of space and time in which events are compared.
BLOCK_METRES = 1_000
BLOCK_SECONDS = 2 * SOON_SECONDS


def located_events(incidents: DataFrame) -> DataFrame:
    """Distinct events with a usable position and offense code; repeated rows are one event."""
    usable = (F.col("offense_code").isNotNull() & F.col("lat").between(-90, 90) & F.col("long").between(-180, 180)
              & ~((F.col("lat") == -1) & (F.col("long") == -1)))
    return incidents.where(usable).select("incident_number", "offense_code", "occurred_on_date", "lat", "long").distinct()


def _metres(lat: Column, long: Column) -> list[Column]:
    """Position from the centre of the earth, so that neither poles nor the date line are special."""
    lat, long = F.radians(lat), F.radians(long)
    return [EARTH_METRES * v for v in (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat))]


def distance(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """Metres between two positions along a great circle."""
    half = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(
        F.sin(F.radians(other_long - long) / 2), 2)
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def followed_events(events: DataFrame) -> DataFrame:
    """Per offense code, its events and those followed by another incident nearby and soon.

    Later events stand in one block of space and time each. An event asks every
    block that its surroundings touch, mostly one to four, and a semi-join
    stops at the first event found, so that busy corners make no pairs.
    """
    at = F.unix_micros("occurred_on_date") / 1_000_000
    placed = events.select("*", at.alias("at"), *[m.alias(n) for m, n in zip(_metres(F.col("lat"), F.col("long")), "xyz")])

    def block(value: Column, size: int) -> Column:
        return F.floor(value / size)

    later = placed.select(*[F.col(c).alias(f"later_{c}") for c in ("incident_number", "at", "lat", "long")], "offense_code",
                          *[block(F.col(n), BLOCK_METRES).alias(n) for n in "xyz"], block(F.col("at"), BLOCK_SECONDS).alias("t"))
    asking = placed.withColumn("t", F.explode(F.sequence(block(F.col("at"), BLOCK_SECONDS),
                                                         block(F.col("at") + SOON_SECONDS, BLOCK_SECONDS))))
    for n in "xyz":
        asking = asking.withColumn(n, F.explode(F.sequence(block(F.col(n) - NEAR_METRES - 1, BLOCK_METRES),
                                                           block(F.col(n) + NEAR_METRES + 1, BLOCK_METRES))))
    gap = F.col("later_at") - F.col("at")
    near = distance(F.col("lat"), F.col("long"), F.col("later_lat"), F.col("later_long")) <= NEAR_METRES
    same_block = [asking[c] == later[c] for c in ("offense_code", "t", "x", "y", "z")]
    followed = asking.join(later, [*same_block, (gap > 0) & (gap <= SOON_SECONDS) & near & ~F.col(
        "later_incident_number").eqNullSafe(F.col("incident_number"))], "left_semi")
    followed = followed.select(*events.columns).distinct().groupBy("offense_code").agg(F.count("*").alias("followed"))
    return (events.groupBy("offense_code").agg(F.count("*").alias("events")).join(followed, "offense_code", "left")
            .select("offense_code", "events", F.coalesce("followed", F.lit(0)).alias("followed")))


def near_repeat_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Events per offense code, and how many another one followed within 200 metres and 14 days."""
    return followed_events(located_events(load_incidents(spark, folder)))


# DuckDB statement over ``incidents`` that states what the job returns.
NEAR_REPEAT_INCIDENTS_SQL = f"""
WITH e AS (SELECT DISTINCT incident_number, offense_code, occurred_on_date AS at, lat, "long" AS lng FROM incidents
           WHERE offense_code IS NOT NULL AND lat BETWEEN -90 AND 90 AND "long" BETWEEN -180 AND 180
             AND NOT (lat = -1 AND "long" = -1)),
f AS (SELECT *, EXISTS (SELECT 1 FROM e l WHERE l.offense_code = e.offense_code
        AND l.incident_number IS DISTINCT FROM e.incident_number AND l.at > e.at AND l.at <= e.at + INTERVAL 336 HOUR
        AND 2 * {EARTH_METRES} * asin(sqrt(least(1, pow(sin(radians(l.lat - e.lat) / 2), 2) + cos(radians(l.lat))
            * cos(radians(e.lat)) * pow(sin(radians(l.lng - e.lng) / 2), 2)))) <= {NEAR_METRES}) AS followed FROM e)
SELECT offense_code, count(*) AS events, count_if(followed)::BIGINT AS followed FROM f GROUP BY offense_code
"""
