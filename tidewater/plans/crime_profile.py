"""Per-district crime profiles from police incident reports.

A profile row per district holds the number of reported offenses, the mean
coordinates, the median number of offenses per month and the three commonest
offense labels. Labels come from an offense-code lookup whose names look like
``THEFT - SHOP - ATTEMPT``; the label is the text before the first hyphen.

Plan shape: every branch aggregates the incidents first (partial aggregation
happens before any shuffle, so a district holding a third of the rows costs no
more than any other), and only the per-(district, code) counts meet the lookup.
The lookup is broadcast after a bounded row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import label_prefix
from tidewater.operators.aggregates import count_per_period, median_of_counts
from tidewater.operators.joins import broadcast_if_small
from tidewater.operators.ranking import rank_in_group, top_labels
from tidewater.schemas import INCIDENTS, OFFENSE_CODES
from tidewater.session import cut_lineage, new_work_dir
from tidewater.sinks.files import sink_single_file
from tidewater.sources.files import read_table, scan_parquet

UNKNOWN_DISTRICT = "UNKNOWN"
PROFILE_COLUMNS = ["district_id", "crimes_total", "lat", "lng", "crimes_monthly",
                   "frequent_crime_types"]


def load_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incidents", INCIDENTS)


def load_offense_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offense_codes", OFFENSE_CODES)


def with_district(incidents: DataFrame) -> DataFrame:
    """``district_id``: the district, NULL replaced by ``UNKNOWN`` (empty text kept)."""
    return incidents.withColumn("district_id", F.coalesce("district", F.lit(UNKNOWN_DISTRICT)))


def offense_labels(codes: DataFrame, dedupe: bool = False) -> DataFrame:
    """``(code, label)`` per lookup row; with ``dedupe`` one row per code (smallest name)."""
    if dedupe:
        codes = codes.groupBy("code").agg(F.min("name").alias("name"))
    return codes.select("code", label_prefix(F.col("name")).alias("label"))


def incident_cells(incidents: DataFrame, period_cols: list[str]) -> DataFrame:
    """Incidents pre-aggregated per (district, period, offense code).

    This is the only pass over the raw incidents: it carries row counts and
    coordinate sums, so totals, centroids, per-period counts and per-code
    counts all derive from it. It holds at most districts x periods x codes
    rows, whatever the number of incidents, and is checkpointed once so the
    three branches of the profile read it instead of the incidents.
    """
    return (with_district(incidents)
            .groupBy("district_id", *period_cols, "offense_code")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("lat").alias("lat_sum"), F.count("lat").alias("lat_n"),
                 F.sum("long").alias("lng_sum"), F.count("long").alias("lng_n")))


def code_label_counts(incidents: DataFrame, codes: DataFrame, dedupe: bool = False,
                      cells: DataFrame | None = None) -> DataFrame:
    """Joined rows per ``(district_id, code, label)``.

    Incidents are counted per (district, code) before the join, so the join
    sees one row per pair instead of one per incident. A code listed twice in
    the lookup matches twice; NULL or unlisted codes match nothing.
    """
    if cells is None:
        per_code = (with_district(incidents).where(F.col("offense_code").isNotNull())
                    .groupBy("district_id", "offense_code").agg(F.count(F.lit(1)).alias("n")))
    else:
        per_code = (cells.where(F.col("offense_code").isNotNull())
                    .groupBy("district_id", "offense_code").agg(F.sum("n").alias("n")))
    labels = broadcast_if_small(offense_labels(codes, dedupe))
    return (per_code.join(labels, per_code.offense_code == labels.code)
            .groupBy("district_id", "code", "label").agg(F.sum("n").alias("n")))


def district_profile(incidents: DataFrame, codes: DataFrame, k: int = 3,
                     rank_by: str = "code", dedupe_lookup: bool = False,
                     period_cols: tuple[str, ...] = ("month",)) -> DataFrame:
    """One profile row per district, largest total first.

    ``rank_by="code"`` ranks (code, label) pairs, so a label may repeat;
    ``"label"`` sums a label over its codes first. ``period_cols`` are the
    columns that define a month (``("month",)`` pools years).
    """
    cells = cut_lineage(incident_cells(incidents, list(period_cols)))
    totals = cells.groupBy("district_id").agg(
        F.sum("n").alias("crimes_total"),
        F.try_divide(F.sum("lat_sum"), F.sum("lat_n")).alias("lat"),
        F.try_divide(F.sum("lng_sum"), F.sum("lng_n")).alias("lng"))
    per_period = cells.groupBy("district_id", *period_cols).agg(F.sum("n").alias("n"))
    monthly = median_of_counts(per_period, "district_id", name="crimes_monthly")
    counts = code_label_counts(incidents, codes, dedupe_lookup, cells=cells)
    if rank_by == "label":
        counts = counts.groupBy("district_id", "label").agg(F.sum("n").alias("n"))
        tie_break = []
    else:
        tie_break = [F.col("code").asc()]
    top = top_labels(counts, "district_id", "label", "n", k, tie_break,
                     name="frequent_crime_types")
    return (totals.join(monthly, "district_id", "left").join(top, "district_id", "left")
            .select(*PROFILE_COLUMNS)
            .orderBy(F.col("crimes_total").desc(), F.col("district_id").asc()))


def write_profile_report(profile: DataFrame, out: str) -> DataFrame:
    """Write the profile as exactly one Parquet file (refusing to overwrite) and read it back."""
    sink_single_file(profile, out,
                     sort_by=[F.col("crimes_total").desc(), F.col("district_id").asc()])
    return scan_parquet(profile.sparkSession, out)


def district_crime_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-district profile; top three labels ranked per offense code."""
    profile = district_profile(load_incidents(spark, folder), load_offense_codes(spark, folder))
    return write_profile_report(profile, new_work_dir(spark, "district_crime_profile"))


def district_crime_profile_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per-district profile; top three labels counted per label, so none repeats."""
    return district_profile(load_incidents(spark, folder), load_offense_codes(spark, folder),
                            rank_by="label")


def district_crime_profile_dedup_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per-district profile over a lookup reduced to one name per code."""
    return district_profile(load_incidents(spark, folder), load_offense_codes(spark, folder),
                            dedupe_lookup=True)


def district_crime_profile_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per-district profile whose monthly median keeps months of different years apart."""
    return district_profile(load_incidents(spark, folder), load_offense_codes(spark, folder),
                            period_cols=("year", "month"))


def monthly_median(incidents: DataFrame, period_cols: list[str], exact: bool = True) -> DataFrame:
    """Per district: the number of observed periods and the median count per period."""
    counts = count_per_period(with_district(incidents), "district_id", period_cols)
    return median_of_counts(counts, "district_id", name="crimes_monthly", exact=exact,
                            n_name="months_observed")


def district_monthly_median_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower median of per-(year, month) counts per district."""
    return monthly_median(load_incidents(spark, folder), ["year", "month"])


def district_monthly_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median of per-(year, month) counts, with bounded memory per district."""
    return monthly_median(load_incidents(spark, folder), ["year", "month"], exact=False)


def district_code_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every (code, label) per district with its count and its gapped rank."""
    counts = code_label_counts(load_incidents(spark, folder), load_offense_codes(spark, folder))
    ranked = rank_in_group(counts, ["district_id"], [F.col("n").desc()])
    return ranked.select("district_id", F.col("code").alias("crime_type_id"),
                         F.col("label").alias("crime_type_name"),
                         F.col("n").alias("crimes"), F.col("rank").cast("int"))


def offense_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One label per code (from its smallest name) and how many names the code carried."""
    codes = load_offense_codes(spark, folder)
    return (codes.groupBy("code").agg(F.min("name").alias("name"),
                                      F.count(F.lit(1)).alias("n_names"))
            .select(F.col("code").alias("crime_type_id"),
                    label_prefix(F.col("name")).alias("crime_type_name"), "n_names"))


def incident_unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Incident rows per offense code that the lookup join loses (NULL or unlisted codes)."""
    per_code = (load_incidents(spark, folder).groupBy("offense_code")
                .agg(F.count(F.lit(1)).alias("incidents")))
    known = broadcast_if_small(load_offense_codes(spark, folder).select("code").distinct())
    return per_code.join(known, per_code.offense_code == known.code, "left_anti")


# DuckDB statements over the input tables that state what the jobs above return.
DISTRICT_CRIME_PROFILE_SQL = r"""
WITH inc AS (SELECT coalesce(district, 'UNKNOWN') AS district_id, * FROM incidents),
tot AS (SELECT district_id, count(*) AS crimes_total, avg(lat) AS lat, avg(long) AS lng
        FROM inc GROUP BY 1),
mon AS (SELECT district_id, month, count(*) AS n FROM inc GROUP BY 1, 2),
med AS (SELECT district_id, n AS crimes_monthly FROM (
          SELECT district_id, n, row_number() OVER (PARTITION BY district_id ORDER BY n) AS rn,
                 count(*) OVER (PARTITION BY district_id) AS c FROM mon)
        WHERE rn = CAST(ceil(c / 2.0) AS BIGINT)),
lab AS (SELECT i.district_id, c.code, regexp_replace(c.name, '(?s)\s*-.*', '') AS label,
               count(*) AS n
        FROM inc i JOIN offense_codes c ON c.code = i.offense_code GROUP BY 1, 2, 3),
top AS (SELECT district_id, string_agg(label, ', ' ORDER BY rn) AS frequent_crime_types
        FROM (SELECT *, row_number() OVER (PARTITION BY district_id
                                           ORDER BY n DESC, label, code) AS rn FROM lab)
        WHERE rn <= 3 GROUP BY 1)
SELECT t.district_id, t.crimes_total, t.lat, t.lng, m.crimes_monthly, p.frequent_crime_types
FROM tot t LEFT JOIN med m USING (district_id) LEFT JOIN top p USING (district_id)
ORDER BY crimes_total DESC, district_id
"""

DISTRICT_CRIME_PROFILE_BY_LABEL_SQL = r"""
WITH inc AS (SELECT coalesce(district, 'UNKNOWN') AS district_id, * FROM incidents),
tot AS (SELECT district_id, count(*) AS crimes_total, avg(lat) AS lat, avg(long) AS lng
        FROM inc GROUP BY 1),
mon AS (SELECT district_id, month, count(*) AS n FROM inc GROUP BY 1, 2),
med AS (SELECT district_id, n AS crimes_monthly FROM (
          SELECT district_id, n, row_number() OVER (PARTITION BY district_id ORDER BY n) AS rn,
                 count(*) OVER (PARTITION BY district_id) AS c FROM mon)
        WHERE rn = CAST(ceil(c / 2.0) AS BIGINT)),
lab AS (SELECT i.district_id, regexp_replace(c.name, '(?s)\s*-.*', '') AS label, count(*) AS n
        FROM inc i JOIN offense_codes c ON c.code = i.offense_code GROUP BY 1, 2),
top AS (SELECT district_id, string_agg(label, ', ' ORDER BY rn) AS frequent_crime_types
        FROM (SELECT *, row_number() OVER (PARTITION BY district_id ORDER BY n DESC, label) AS rn
              FROM lab)
        WHERE rn <= 3 GROUP BY 1)
SELECT t.district_id, t.crimes_total, t.lat, t.lng, m.crimes_monthly, p.frequent_crime_types
FROM tot t LEFT JOIN med m USING (district_id) LEFT JOIN top p USING (district_id)
ORDER BY crimes_total DESC, district_id
"""

DISTRICT_CRIME_PROFILE_DEDUP_CODES_SQL = DISTRICT_CRIME_PROFILE_SQL.replace(
    "JOIN offense_codes c ON",
    "JOIN (SELECT code, min(name) AS name FROM offense_codes GROUP BY code) c ON")

DISTRICT_CRIME_PROFILE_YEAR_MONTH_SQL = DISTRICT_CRIME_PROFILE_SQL.replace(
    "SELECT district_id, month, count(*) AS n FROM inc GROUP BY 1, 2",
    "SELECT district_id, year, month, count(*) AS n FROM inc GROUP BY 1, 2, 3")

DISTRICT_MONTHLY_MEDIAN_YEAR_MONTH_SQL = r"""
WITH mon AS (SELECT coalesce(district, 'UNKNOWN') AS district_id, year, month, count(*) AS n
             FROM incidents GROUP BY 1, 2, 3)
SELECT district_id, c AS months_observed, n AS crimes_monthly FROM (
  SELECT district_id, n, row_number() OVER (PARTITION BY district_id ORDER BY n) AS rn,
         count(*) OVER (PARTITION BY district_id) AS c FROM mon)
WHERE rn = CAST(ceil(c / 2.0) AS BIGINT)
"""

DISTRICT_CODE_RANK_SQL = r"""
WITH lab AS (SELECT coalesce(i.district, 'UNKNOWN') AS district_id, c.code AS crime_type_id,
                    regexp_replace(c.name, '(?s)\s*-.*', '') AS crime_type_name, count(*) AS crimes
             FROM incidents i JOIN offense_codes c ON c.code = i.offense_code GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (PARTITION BY district_id ORDER BY crimes DESC) AS INTEGER) AS rank
FROM lab
"""

OFFENSE_CODE_LOOKUP_SQL = r"""
SELECT code AS crime_type_id, regexp_replace(min(name), '(?s)\s*-.*', '') AS crime_type_name,
       count(*) AS n_names
FROM offense_codes GROUP BY code
"""

INCIDENT_UNMATCHED_CODES_SQL = r"""
SELECT offense_code, count(*) AS incidents FROM incidents
WHERE offense_code IS NULL OR offense_code NOT IN (SELECT code FROM offense_codes)
GROUP BY offense_code
"""
