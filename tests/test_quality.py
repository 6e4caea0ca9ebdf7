"""Legacy repair, lenient coercion and dimension checks."""

import pytest
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.plans import quality, reports
from coursepulse.sources.tables import PortalTables


def _legacy(spark, **over):
    row = {n: None for n in schemas.USER_LOGS_NAMES}
    row.update(courseid=1, userid=2, num_week=40, s_all=9)
    row.update(over)
    return spark.createDataFrame([tuple(row[n] for n in schemas.USER_LOGS_NAMES)],
                                 schemas.USER_LOGS_LEGACY)


def test_normalize_accepts_legacy_forms(spark):
    df = _legacy(spark, s_all_avg="9,5", s_course_viewed_avg="12", namer_level=" 04",
                 leveled="1", date_vatt="1.6.2023", name_vatt=" Зачёт ")
    r = quality.normalize_legacy_logs(df).first()
    assert (r["s_all_avg"], r["s_course_viewed_avg"], r["namer_level"], r["leveled"]) == \
        (9.5, 12.0, 4, 1)
    assert str(r["date_vatt"]) == "2023-06-01" and r["name_vatt"] == " Зачёт "
    assert [f.name for f in quality.normalize_legacy_logs(df).schema.fields] == \
        schemas.USER_LOGS_NAMES


@pytest.mark.parametrize("column,value", [("s_all_avg", "1.234,5"), ("s_all_avg", ""),
                                          ("namer_level", "отл"), ("date_vatt", "31.02.2023"),
                                          ("leveled", "1.5")])
def test_normalize_fails_on_bad_text(spark, column, value):
    df = _legacy(spark, **{column: value})
    with pytest.raises(Exception, match="cannot convert"):
        quality.normalize_legacy_logs(df).collect()
    errors = quality.legacy_value_errors(df).collect()
    assert [(e["column_name"], e["value"]) for e in errors] == [(column, value)]


def test_mean_cleaned_activity(spark):
    rows = [_legacy(spark, s_all_avg=v) for v in ("9,5", "10", None)]
    df = rows[0].unionByName(rows[1]).unionByName(rows[2])
    assert quality.mean_cleaned_activity(df).first()["avg_activity"] == pytest.approx(9.75)


def test_coerce_is_lenient(spark):
    vals = {"12.5": 12.5, " 3 ": 3.0, "9,5": None, "": None, "NaN": None, "1e2": 100.0,
            "Infinity": None}
    for text, want in vals.items():
        r = quality.coerce_legacy_numeric(_legacy(spark, s_all_avg=text)).first()
        assert r["s_all_avg"] == want, text
        assert r["s_all"] == 9.0


def test_department_key_check(spark):
    # Made-up department rows with every kind of problem.
    deps = spark.createDataFrame([(1, "А"), (2, " Б"), (2, "В"), (None, "Г"), (3, None), (4, "  ")],
                                 schemas.DEPARTMENTS)
    got = sorted((r["id"] if r["id"] is not None else -1, r["problem"])
                 for r in quality.department_key_check(deps).collect())
    assert got == [(-1, "null_id"), (2, "duplicate_id"), (2, "duplicate_id"), (2, "padded_name"),
                   (3, "null_name"), (4, "blank_name"), (4, "padded_name")]


def test_decoded_assessment(spark):
    df = _legacy(spark).select(F.lit("  Зачёт\t с  ОЦЕНКОЙ ").alias("name_vatt"),
                               *[F.lit(None).cast("int").alias(c) for c in
                                 ("userid", "courseid", "num_week", "leveled", "name_osno",
                                  "kurs", "namer_level")])
    r = reports.decode_log_labels(df).first()
    assert r["assessment"] == "зачет с оценкой"
    assert r["education_level"] == "не определено" and r["kurs_name"] is None


def test_distinct_rows_are_compared_after_the_shuffle_only(spark, sf001):
    logs = PortalTables(spark, sf001).user_logs.where("userid % 100 = 1")
    twice = logs.withColumn("s_all_avg", F.lit(0.0)).unionByName(logs.withColumn("s_all_avg", F.lit(-0.0)))
    kept = quality.distinct_user_logs(twice)
    assert kept.count() == logs.drop("s_all_avg").distinct().count()
    plan = quality.distinct_user_logs(PortalTables(spark, sf001).user_logs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
