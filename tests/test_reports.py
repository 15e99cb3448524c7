"""Reports that read several days or events together."""

import json
from datetime import datetime, timedelta

import pytest

from tidewater.plans import currency_history, currency_risk, edit_reports, hot_spots, near_repeats
from tidewater.schemas import INCIDENTS, MESSAGES
from tests.oracle import assert_same_rows

CASES = [
    (near_repeats.near_repeat_incidents, near_repeats.NEAR_REPEAT_INCIDENTS_SQL),
    (hot_spots.incident_hotspot_cells, hot_spots.INCIDENT_HOTSPOT_CELLS_SQL),
    (currency_risk.currency_monthly_risk, currency_risk.CURRENCY_MONTHLY_RISK_SQL),
    (currency_history.currency_daily_series, currency_history.CURRENCY_DAILY_SERIES_SQL),
    (currency_history.currency_month_restatements, currency_history.CURRENCY_MONTH_RESTATEMENTS_SQL),
    (edit_reports.edit_daily_wiki_report, edit_reports.EDIT_DAILY_WIKI_REPORT_SQL),
    (edit_reports.editor_sessions, edit_reports.EDITOR_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_cells_round_down_and_split_years(spark):
    latest = datetime(2020, 6, 1)
    places = [("a", latest, 40.29, -75.1134), ("a", latest, 40.29, -75.1134), ("b", latest - timedelta(365), 40.2999, -75.12),
              ("c", latest - timedelta(730), 40.29, -75.12), ("d", latest, -1.0, -1.0), ("e", latest, None, 3.0)]
    rows = [{"incident_number": n, "occurred_on_date": at, "lat": lat, "long": long} for n, at, lat, long in places]
    cells = hot_spots.hot_spot_cells(spark.createDataFrame(rows, INCIDENTS)).collect()
    assert [(str(r.cell_lat), str(r.cell_long), r.recent, r.before, r.change) for r in cells] == [("40.29", "-75.12", 1, 1, 0)]


def test_sessions_end_after_thirty_minutes(spark):
    # Edits made up for the test; the third comes exactly thirty minutes after the second.
    def edit(second, event_id=None):
        return {"bot": False, "type": "edit", "user": "u", "title": "t", "timestamp": second, "meta": {"id": event_id}}

    values = [edit(0, "x"), {"Events": [edit(1799), edit(0, "x")]}, edit(3599)]
    rows = [(None, json.dumps(v).encode(), "edits", 0, i, datetime(2020, 1, 1), 0) for i, v in enumerate(values)]
    sessions = edit_reports.work_sessions(edit_reports.distinct_events(spark.createDataFrame(rows, MESSAGES)))
    assert sorted((r.edits, r.pages) for r in sessions.collect()) == [(1, 1), (2, 1)]


def test_repeats_across_the_date_line_and_at_the_limits(spark):
    start = datetime(2020, 1, 1)
    # (incident, days later, lat, long): 0.0017 degrees are 189 metres, 0.0019 are 211.
    places = [("a", 0, 0.0, 179.9999), ("b", 14, 0.0, -179.9999), ("c", 0, 50.0, 3.0), ("d", 1, 50.0017, 3.0), ("d", 1, 50.0036, 3.0),
              ("e", 0, 89.9999, 10.0), ("f", 0.5, 89.9999, -170.0), ("g", 100, 50.0, 3.0), ("g", 101, 50.0, 3.0)]
    rows = [{"incident_number": n, "offense_code": 1, "occurred_on_date": start + timedelta(days), "lat": lat, "long": long}
            for n, days, lat, long in places]
    events = near_repeats.located_events(spark.createDataFrame(rows + rows[:2], INCIDENTS))
    assert [tuple(r) for r in near_repeats.followed_events(events).collect()] == [(1, 9, 3)]
