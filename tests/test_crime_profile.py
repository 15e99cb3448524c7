import pytest

from tidewater.plans import crime_profile as cp
from tests.oracle import assert_same_rows

CASES = [
    (cp.district_crime_profile, cp.DISTRICT_CRIME_PROFILE_SQL, True),
    (cp.district_crime_profile_by_label, cp.DISTRICT_CRIME_PROFILE_BY_LABEL_SQL, True),
    (cp.district_crime_profile_dedup_codes, cp.DISTRICT_CRIME_PROFILE_DEDUP_CODES_SQL, True),
    (cp.district_crime_profile_year_month, cp.DISTRICT_CRIME_PROFILE_YEAR_MONTH_SQL, True),
    (cp.district_monthly_median_year_month, cp.DISTRICT_MONTHLY_MEDIAN_YEAR_MONTH_SQL, False),
    (cp.district_code_rank, cp.DISTRICT_CODE_RANK_SQL, False),
    (cp.offense_code_lookup, cp.OFFENSE_CODE_LOOKUP_SQL, False),
    (cp.incident_unmatched_codes, cp.INCIDENT_UNMATCHED_CODES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data, job, sql, ordered):
    folder = request.getfixturevalue(data)
    assert assert_same_rows(job(spark, folder), folder, sql, ordered) > 0
