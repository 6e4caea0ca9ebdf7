"""Every job with reference SQL returns what DuckDB returns for that SQL."""

import pytest

from compare import diff, duckdb_rows
from coursepulse import jobs
from coursepulse.plans.sql_reference import reference_sql

SQL = reference_sql()
JOBS = sorted(n for n in SQL if hasattr(jobs, n))
# Jobs that, by design, refuse the odd rows: a NULL student or course id, or
# an enrolment with events but no week to divide them by.
EXPECTED_FAILURES = {name: "NULL" for name in (
    "mart_base", "mart_department", "mart_education", "mart_totals", "mart_weekly_average",
    "mart_peak_week", "mart_activity_category", "mart_consistency", "mart_consistency_by_course")}
EXPECTED_FAILURES["update_mart_measures"] = "DIVIDE_BY_ZERO"


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(folder, SQL[name])
    assert diff(rows, df.columns, expected, cols) == ""


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    if name in EXPECTED_FAILURES:
        with pytest.raises(Exception, match=EXPECTED_FAILURES[name]):
            getattr(jobs, name)(spark, odd_dir).collect()
    else:
        _check(spark, odd_dir, name)


def test_full_mart_measures_match_reference_sql(spark, sf001):
    df = jobs.build_student_mart(spark, sf001).drop("last_update")
    cols, expected = duckdb_rows(sf001, SQL["build_student_mart_measures"])
    assert diff([tuple(r) for r in df.collect()], df.columns, expected, cols) == ""
