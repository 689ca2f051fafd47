"""Month arithmetic behind the staging window, retention and the loader."""

import datetime as dt

from tripzone.functions import dates
from tripzone.operators import ingest


def test_month_arithmetic_across_years():
    assert dates.add_months(dt.date(2025, 1, 31), -1) == dt.date(2024, 12, 1)
    assert dates.add_months(dt.date(2024, 12, 15), 1) == dt.date(2025, 1, 1)
    assert dates.add_months(dt.date(2025, 3, 1), -12) == dt.date(2024, 3, 1)


def test_staging_window_and_cutoff():
    assert dates.staging_window("2025-12-10", 12) == (dt.date(2024, 12, 1), dt.date(2025, 12, 1))
    assert dates.retention_cutoff(dt.datetime(2025, 1, 1, 5), 12) == dt.date(2024, 1, 1)


def test_candidate_months():
    assert ingest.candidate_months(dt.date(2025, 12, 10), "2025-01", 12) == [f"2025-{m:02d}" for m in range(1, 13)]
    assert ingest.candidate_months(dt.date(2025, 12, 10), "2020-01", 12)[0] == "2024-12"  # capped by retention
    assert ingest.candidate_months(dt.date(2025, 3, 10), "2025-04", 12) == []


def test_month_labels():
    assert dates.month_label(dates.parse_month("2025-07")) == "2025-07"
