"""Student estimates over ranges of weeks against exact counts."""

from collections import defaultdict

from pyspark.sql import functions as F

from coursepulse import jobs
from coursepulse.sources.tables import PortalTables


def test_every_range_is_within_five_percent(spark, sf001):
    t = PortalTables(spark, sf001)
    seen = defaultdict(lambda: defaultdict(set))
    named = t.user_logs.join(t.departments, F.col("depart") == F.col("id")).where("name IS NOT NULL AND num_week IS NOT NULL")
    for r in named.select("name", "num_week", "userid").distinct().collect():
        seen[r.name][r.num_week] |= {r.userid} - {None}
    want = {(name, a, b): len(set().union(*[s for w, s in weeks.items() if a <= w <= b])) for name, weeks in seen.items() for a in weeks for b in weeks if a <= b}
    got = {(r.name, r.first_week, r.last_week): r.num_students for r in jobs.approx_students_by_week_range(spark, sf001).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
