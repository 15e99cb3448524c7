import pytest

from tidewater.plans import wine_records as wr
from tests.oracle import assert_same_rows

CASES = [
    (wr.wine_record_ingest, wr.WINE_RECORD_INGEST_SQL),
    (wr.wine_line_rejects, wr.WINE_LINE_REJECTS_SQL),
    (wr.wine_record_report, wr.WINE_RECORD_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert_same_rows(job(spark, folder), folder, sql)


def test_strict_member_types(spark):
    # Review lines made up for the test: good, mistyped, truncated and odd shapes.
    lines = spark.createDataFrame([
        ("f", 1, '{"id":1,"country":"Italy","points":87,"price":15.5,"title":"A","variety":"R","winery":"N"}'),
        ("f", 2, '{"id":2,"points":90,"title":"Beta: {Reserve}","price":0.125}'),
        ("f", 3, '{"id":3,"price":"12.5"}'),
        ("f", 4, "not json"),
        ("f", 5, ""),
        ("f", 6, '{"id":1.0}'),
        ("f", 7, '{"country":5}'),
        ("f", 8, "[1]"),
        ("f", 9, '{"price":null,"extra":{"a":1}}'),
        ("f", 11, '{"id":1} x'),
        ("f", 12, '{"points":3000000000}'),
        ("f", 10, '{"title":"caf\\u00e9 \\"x\\""}'),
    ], "file_name string, line_no long, line string")
    parsed = wr.parse_reviews(lines)
    accepted = {r.line_no for r in wr.accepted_records(parsed).collect()}
    rejected = {r.line_no for r in wr.rejected_lines(parsed).collect()}
    assert accepted == {1, 2, 9, 10}
    assert rejected == {3, 4, 5, 6, 7, 8, 11, 12}
    blocks = {r.line_no: r.block for r in wr.record_blocks(wr.accepted_records(parsed)).collect()}
    assert blocks[2] == ("========Bottle=========\nID : 2\nCOUNTRY : \nPOINTS : 90\nPRICE : 0.13\n"
                         "TITLE : Beta: {Reserve}\nVARIETY : \nWINERY : \n")
    assert "PRICE : 0.00\n" in blocks[9] and "ID : 0\n" in blocks[9]
    assert 'TITLE : café "x"\n' in blocks[10]


def test_review_files_from_text(spark, scratch_dir):
    import os
    path = os.path.join(scratch_dir, "reviews.jsonl")
    # Made-up review lines: a record, an empty line and a broken line.
    with open(path, "w") as fh:
        fh.write('{"id": 1, "title": "A"}\n\n{"id": 2,\n')
    parsed = wr.parse_review_files(spark, path)
    got = sorted((r.line_no, r.accepted) for r in parsed.collect())
    assert got == [(1, True), (2, False), (3, False)]
