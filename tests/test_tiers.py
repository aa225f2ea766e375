import os

from pyspark.sql import functions as F

from txscreen.streaming import tiers

SCHEMA = "key string, n bigint"


def test_parts_cover_every_batch_once_in_few_folders():
    for through in [*range(-1, 100), 12_345_678]:
        found = tiers.parts(through, 4)
        ends = [n for _, n in found]
        starts = [n - 4**k + 1 for k, n in found]
        assert starts == [0, *(n + 1 for n in ends[:-1])][: len(starts)] and (ends or [-1])[-1] == through
        assert len(found) <= 3 * 13


def test_merged_results_add_up_and_a_replayed_batch_changes_nothing(spark, scratch):
    def merge(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    assert tiers.last_batch(spark, scratch) == -1
    assert tiers.read_tiers(spark, scratch, SCHEMA).count() == 0
    for batch in (*range(8), 7, 8, 9, 10):
        rows = spark.createDataFrame([("all", 1), (f"only {batch}", batch)], SCHEMA)
        tiers.store_batch(rows, scratch, batch, SCHEMA, merge, fan=3)
    assert tiers.last_batch(spark, scratch) == 10
    got = tiers.read_tiers(spark, scratch, SCHEMA, fan=3)
    assert {r.batch_id for r in got.collect()} == {8, 9, 10}
    assert {r.key: r.n for r in merge(got).collect()} == {"all": 11} | {f"only {b}": b for b in range(11)}
    assert sorted(os.listdir(f"{scratch}/tier=1")) == ["_staging", "batch_id=2", "batch_id=5", "batch_id=8"]
    assert {r.key: r.n for r in merge(tiers.read_tiers(spark, scratch, SCHEMA, 6, fan=3)).collect()}["all"] == 7
