"""The mart command line publishes committed versions and refreshes from them."""

from coursepulse import cli
from coursepulse.sources import snapshots


def test_build_then_refresh(spark, sf001, tmp_path):
    target = str(tmp_path / "mart")
    first = cli.build(spark, sf001, target)
    second = cli.refresh(spark, sf001, target)
    assert first.endswith("v=1") and second.endswith("v=2")
    a = spark.read.parquet(first).drop("last_update")
    b = snapshots.read_latest(spark, target).drop("last_update")
    # Refreshing a fresh build from the same logs changes no measure.
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_failed_build_publishes_nothing(spark, odd_dir, tmp_path):
    target = str(tmp_path / "mart")
    try:
        cli.build(spark, odd_dir, target)
    except Exception:
        pass
    assert snapshots.latest_path(spark, target) is None
