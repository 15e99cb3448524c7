"""Typed ingest and text report of JSON-lines wine reviews.

Each line is parsed once into Spark's ``VARIANT`` type, which keeps every
member's JSON type, so acceptance is strict: a line is a record only when it
is one JSON object whose known members are absent, null or of the declared
JSON type (a quoted price is rejected, not coerced). Rejected lines are set
aside with their file and line number; every line lands on exactly one side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formatting import format_record
from tidewater.functions.json_text import json_member, json_type, with_json_object
from tidewater.schemas import WINE_LINES, WINE_RECORD
from tidewater.session import new_work_dir
from tidewater.sources.files import read_table, scan_numbered_lines, spread

MEMBERS = WINE_RECORD.names
RECORD_COLUMNS = ["file_name", "line_no", *MEMBERS]
BANNER = "========Bottle========="
# Report lines: label, Java format, member.
REPORT_FIELDS = [("ID", "%d", "id"), ("COUNTRY", "%s", "country"), ("POINTS", "%d", "points"),
                 ("PRICE", "%.2f", "price"), ("TITLE", "%s", "title"),
                 ("VARIETY", "%s", "variety"), ("WINERY", "%s", "winery")]


def load_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "wine_review_lines", WINE_LINES))


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Lines with ``accepted`` and the typed record members (NULL unless accepted).

    A member is right when it is absent, null or readable as its declared type;
    an integer beyond that type's range is not.
    """
    doc = F.col("doc")
    members = {f.name: json_member(doc, f"$.{f.name}", f.dataType) for f in WINE_RECORD}
    accepted = doc.isNotNull()
    for name, value in members.items():
        accepted &= value.isNotNull() | (F.coalesce(json_type(doc, f"$.{name}"), F.lit("VOID")) == "VOID")
    return (with_json_object(lines.select("file_name", "line_no", "line"), "line")
            .withColumn("accepted", accepted)
            .select("file_name", "line_no", "line", "accepted",
                    *[F.when(F.col("accepted"), value).alias(name) for name, value in members.items()]))


def parse_review_files(spark: SparkSession, path: str) -> DataFrame:
    """``parse_reviews`` over JSON-lines files read as text, numbered per file."""
    return parse_reviews(spread(scan_numbered_lines(spark, path)))


def accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.where("accepted").select(*RECORD_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted")).select("file_name", "line_no", "line")


def record_blocks(records: DataFrame) -> DataFrame:
    """One eight-line text block per record; NULL numbers print 0, NULL text empty."""
    block = format_record(BANNER, [(label, fmt, F.col(m)) for label, fmt, m in REPORT_FIELDS])
    return records.select("file_name", "line_no", block.alias("block"))


def wine_record_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the accepted review lines."""
    return accepted_records(parse_reviews(load_review_lines(spark, folder)))


def wine_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Review lines that are not valid records, with their location."""
    return rejected_lines(parse_reviews(load_review_lines(spark, folder)))


def wine_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted blocks written as text files, with rejects set aside; returns the blocks.

    Parsing runs once: the parsed lines are written as a table, and the
    report, its text files and the rejects are all read from that table.
    """
    out = new_work_dir(spark, "wine_record_report")
    parse_reviews(load_review_lines(spark, folder)).write.mode("errorifexists").parquet(
        f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    rejected_lines(parsed).write.mode("errorifexists").parquet(f"{out}/rejects")
    blocks = record_blocks(accepted_records(parsed))
    blocks.write.mode("errorifexists").parquet(f"{out}/blocks")
    stored = spark.read.parquet(f"{out}/blocks")
    # Each block already ends in a newline; the writer adds it back after each row.
    text = F.regexp_replace("block", "\n$", "")
    stored.orderBy("file_name", "line_no").select(text).write.mode("errorifexists").text(
        f"{out}/text")
    return stored


# ---------------------------------------------------------------- DuckDB statements

_T = "json_type(j, '$.{m}')"
_ACCEPT = " AND ".join(
    f"({_T.format(m=m)} IS NULL OR {_T.format(m=m)} IN ('NULL', {', '.join(repr(x) for x in kinds)}))"
    for m, kinds in [("id", ["UBIGINT", "BIGINT"]), ("points", ["UBIGINT", "BIGINT"]),
                     ("price", ["UBIGINT", "BIGINT", "DOUBLE"]), ("country", ["VARCHAR"]),
                     ("title", ["VARCHAR"]), ("variety", ["VARCHAR"]), ("winery", ["VARCHAR"])])

PARSED_REVIEWS_SQL = f"""
SELECT file_name, line_no, line,
       coalesce(json_valid(line) AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT', false) AS is_obj,
       TRY_CAST(line AS JSON) AS j
FROM wine_review_lines
"""

WINE_RECORD_INGEST_SQL = f"""
SELECT file_name, line_no, (j->>'$.id')::BIGINT AS id, j->>'$.country' AS country,
       (j->>'$.points')::INTEGER AS points, (j->>'$.price')::FLOAT AS price, j->>'$.title' AS title,
       j->>'$.variety' AS variety, j->>'$.winery' AS winery
FROM ({PARSED_REVIEWS_SQL}) WHERE is_obj AND {_ACCEPT}
"""

WINE_LINE_REJECTS_SQL = f"""
SELECT file_name, line_no, line FROM ({PARSED_REVIEWS_SQL})
WHERE NOT is_obj OR NOT ({_ACCEPT})
"""

WINE_RECORD_REPORT_SQL = f"""
SELECT file_name, line_no,
       '{BANNER}' || chr(10) || 'ID : ' || coalesce(id, 0) || chr(10)
       || 'COUNTRY : ' || coalesce(country, '') || chr(10) || 'POINTS : ' || coalesce(points, 0) || chr(10)
       || 'PRICE : ' || printf('%.2f', round(coalesce(price, 0)::VARCHAR::DECIMAL(38,10), 2)) || chr(10)
       || 'TITLE : ' || coalesce(title, '') || chr(10) || 'VARIETY : ' || coalesce(variety, '') || chr(10)
       || 'WINERY : ' || coalesce(winery, '') || chr(10) AS block
FROM ({WINE_RECORD_INGEST_SQL})
"""
