import pytest

from tidewater.streaming import edit_monitors as em
from tests.oracle import assert_same_rows

CASES = [
    (em.edit_schema_drift_stream, em.EDIT_SCHEMA_DRIFT_SQL),
    (em.edit_daily_counts_new_column, em.EDIT_DAILY_COUNTS_NEW_COLUMN_SQL),
    (em.edit_batches_refused, em.EDIT_BATCHES_REFUSED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0
