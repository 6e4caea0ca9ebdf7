"""Physical plans: no Python UDFs, no cartesian products, no single-task sort of enrolments."""

from coursepulse import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_is_parallel(spark, sf001):
    plan = _plan(jobs.build_student_mart(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The only unpartitioned window runs over distinct totals, not enrolment rows.
    assert plan.count("SinglePartition") <= 2


def test_scans_prune_columns(spark, sf001):
    plan = _plan(jobs.course_count(spark, sf001))
    assert "ReadSchema: struct<courseid:int>" in plan


def test_reports_have_no_python(spark, sf001):
    for name in ("weekly_activity_by_funding", "activity_box_stats", "top_department_by_grade",
                 "load_user_logs_csv", "funding_activity_test"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in plan, name
