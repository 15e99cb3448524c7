"""Incident hot spots: small map cells, the latest year against the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.crime_profile import load_incidents

PERIOD_DAYS = 365


def hot_spot_cells(incidents: DataFrame, decimals: int = 2, days: int = PERIOD_DAYS) -> DataFrame:
    """Distinct incidents per cell in the last ``days`` days and in as many days before.

    A cell is named by its coordinates rounded down to ``decimals``. They are
    rounded as decimals, since 40.29 as a binary fraction lies below 40.29.
    Rows without coordinates, or with the placeholder -1/-1, have no cell.
    """
    latest = incidents.select(F.max("occurred_on_date")).scalar()
    at = F.col("occurred_on_date")
    day = F.make_dt_interval(days=F.lit(days))
    period = F.when(at > latest - day, "recent").when(at > latest - day * 2, "before")
    cell = [F.floor(F.col(c).cast("decimal(38,30)"), F.lit(decimals)).cast(f"decimal(9,{decimals})").alias(f"cell_{c}")
            for c in ("lat", "long")]
    placed = incidents.where(~((F.col("lat") == -1) & (F.col("long") == -1)))
    seen = (placed.select(*cell, "incident_number", period.alias("period"))
            .where(F.col("cell_lat").isNotNull() & F.col("cell_long").isNotNull() & F.col("period").isNotNull())
            .distinct())
    counts = seen.groupBy("cell_lat", "cell_long").agg(
        F.count_if(F.col("period") == "recent").alias("recent"),
        F.count_if(F.col("period") == "before").alias("before"))
    return counts.withColumn("change", F.col("recent") - F.col("before"))


def incident_hotspot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per map cell in the latest year, the year before, and the change."""
    return hot_spot_cells(load_incidents(spark, folder))


# DuckDB statement over ``incidents`` that states what the job returns.
INCIDENT_HOTSPOT_CELLS_SQL = """
WITH t AS (SELECT max(occurred_on_date) AS latest FROM incidents),
i AS (SELECT (floor(lat::DECIMAL(30,15) * 100) / 100)::DECIMAL(9,2) AS cell_lat,
             (floor(long::DECIMAL(30,15) * 100) / 100)::DECIMAL(9,2) AS cell_long, incident_number,
             occurred_on_date > latest - INTERVAL 365 DAY AS recent
      FROM incidents, t
      WHERE lat IS NOT NULL AND long IS NOT NULL AND NOT (lat = -1 AND long = -1)
        AND occurred_on_date > latest - INTERVAL 730 DAY),
c AS (SELECT cell_lat, cell_long, count(DISTINCT incident_number) FILTER (recent) AS recent,
             count(DISTINCT incident_number) FILTER (NOT recent) AS before FROM i GROUP BY 1, 2)
SELECT *, recent - before AS change FROM c
"""
