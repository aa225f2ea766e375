import pytest

from txscreen.plans import activity, screening, statistics


def test_blacklist_report_limits_and_order(spark, mid_dir):
    rows = screening.blacklist_report(spark, mid_dir, 20).collect()
    for label in ("Senders", "Receivers"):
        ids = [r["party_id"] for r in rows if r["type"] == label]
        assert len(ids) <= 20 and ids == sorted(ids)
    with pytest.raises(ValueError):
        screening.blacklist_report(spark, mid_dir, 0)


def test_policy_comparison_parties_agree(spark, mid_dir):
    rows = statistics.policy_comparison(spark, mid_dir).collect()
    assert len(rows) == 6
    for role in ("sender", "receiver"):
        assert len({r["parties"] for r in rows if r["role"] == role}) == 1


def test_directory_prefers_latest_then_greatest_name(spark):
    from txscreen.operators import directory

    import datetime as dt

    act = spark.createDataFrame(
        [
            ("p", "old", dt.datetime(2025, 3, 1)),
            ("p", "Bob", dt.datetime(2025, 3, 2)),
            ("p", "bob", dt.datetime(2025, 3, 2)),
            ("q", "Q", dt.datetime(2025, 3, 1)),
        ],
        "party_id string, party_name string, tx_dt timestamp",
    )
    got = {r["party_id"]: r["party_name"] for r in directory.party_directory(act).collect()}
    assert got == {"p": "bob", "q": "Q"}


def test_activity_distribution_is_complete(spark, small_dir):
    rows = activity.activity_distribution(spark, small_dir).collect()
    assert len(rows) == 8
    total = sum(r["party_days"] for r in rows)
    assert total == activity.daily_party_counts(spark, small_dir).count()


def test_sort_transactions_numbers_rows_in_order(spark, small_dir, scratch):
    from txscreen.plans.ingestion import sort_transactions

    rows = sorted(sort_transactions(spark, small_dir, out_dir=scratch + "/sorted").collect(), key=lambda r: r["seq"])
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["tx_dt"], r["origin"], r["part_no"], r["position"]) for r in rows]
    assert keys == sorted(keys)


def test_approx_active_parties_within_five_percent(spark, mid_dir):
    from pyspark.sql import functions as F

    from txscreen.functions.fields import utc_date
    from txscreen.plans.inputs import Inputs

    est = {r["tx_date"]: r for r in activity.approx_daily_active_parties(spark, mid_dir).collect()}
    exact = (
        Inputs(spark, mid_dir)
        .tx.groupBy(utc_date(F.col("tx_dt")).alias("d"))
        .agg(F.countDistinct("from_party_id").alias("s"), F.countDistinct("to_party_id").alias("r"))
        .collect()
    )
    for r in exact:
        e = est[r["d"]]
        assert abs(e["senders_est"] - r["s"]) <= 0.05 * r["s"]
        assert abs(e["receivers_est"] - r["r"]) <= 0.05 * r["r"]
