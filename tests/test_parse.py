import datetime as dt

from pyspark.sql import functions as F

from txscreen.streaming import source
from txscreen.operators import parse

from . import sequential_model as model

MSG = "records: topic string, part_no int, msg_offset bigint, publish_ts timestamp, value binary"
PUB = dt.datetime(2024, 2, 1, 9, 0, 5, tzinfo=dt.timezone.utc)


def _messages(spark, values):
    rows = [("t", 0, i, PUB, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MSG.split(": ", 1)[1])


def test_message_golden_cases(spark):
    # Made-up payments for the test; the ids are not real accounts.
    good = "1;2024-02-01T09:00:00Z;2024-01-01T23:59:58Z;007;Ana One;42;Bo Two"
    values = [
        good.encode(),
        (good + "\n").encode(),
        (good + "\r\n").encode(),
        good.encode(),
        '1;2024-02-01T09:00:00Z;2024-01-01T23:59:58Z;007;"Ana" Ñoño 名;42;Bo Two'.encode(),
        "1;2024-02-01T09:00:00Z;2024-01-01T23:59:58Z;007;Ana;42".encode(),
        "1;2024-02-01T09:00:00Z;2024-01-01T23:59:58Z;007;Ana; One;42;Bo".encode(),
        "1;2024-02-01T09:00:00Z;yesterday;007;Ana;42;Bo".encode(),
        "1;2024-02-01T09:00:00Z;2024-02-30T10:00:00Z;007;Ana;42;Bo".encode(),
        "1;2024-02-01T09:00:00Z;2024-02-01 10:00:00Z;007;Ana;42;Bo".encode(),
        "1;2024-02-01T09:00:00Z;2024-01-01T23:59:58Z;;Ana;42;Bo".encode(),
        b"",
        b"1;2024-02-01T09:00:00Z;2024-01-01T23:59:58Z;007;Jos\xe9;42;Bo",
    ]
    df = _messages(spark, values)
    ok = {r["position"]: r for r in parse.parse_messages(df).collect()}
    bad = {r["position"]: r["error"] for r in parse.quarantine(df, spark.createDataFrame([], "file_name string, line_no bigint, line string")).collect()}
    assert set(ok) == {0, 1, 2, 3, 4, 12}
    assert ok[0]["from_party_id"] == "007" and ok[0]["to_party_name"] == "Bo Two"
    assert ok[1]["to_party_name"] == "Bo Two" and ok[2]["to_party_name"] == "Bo Two"
    assert ok[0]["tx_id"] != ok[3]["tx_id"]
    assert ok[4]["from_party_name"] == '"Ana" Ñoño 名'
    assert ok[12]["from_party_name"] == "Jos�"
    assert ok[0]["tx_dt"] == dt.datetime(2024, 1, 1, 23, 59, 58)
    assert bad == {
        5: "field_count",
        6: "field_count",
        7: "bad_timestamp",
        8: "bad_timestamp",
        9: "bad_timestamp",
        10: "missing_party",
        11: "field_count",
    }


def test_file_lines(spark):
    # Made-up export lines, with a header, trailer, blank and CRLF line.
    lines = [
        ("f1", 1, "tx_dt;from_party_id;from_party_name;to_party_id;to_party_name"),
        ("f1", 2, "2025-03-01T10:00:00Z;01;A;02;B\r"),
        ("f1", 3, "2025-03-01T10:00:00Z;01;A;02;B"),
        ("f1", 4, ""),
        ("f1", 5, "-- end of export --"),
        ("f1", 6, "2025-03-01T10:00:00Z;01;A;;B"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    ok = {r["position"]: r for r in parse.parse_file_lines(df).collect()}
    assert set(ok) == {2, 3}
    assert ok[2]["to_party_name"] == "B" and ok[2]["part_no"] == 0
    assert ok[2]["tx_id"] != ok[3]["tx_id"]
    empty = spark.createDataFrame([], MSG.split(": ", 1)[1])
    bad = {r["position"]: r["error"] for r in parse.quarantine(empty, df).collect()}
    assert bad == {1: "bad_timestamp", 4: "field_count", 5: "field_count", 6: "missing_party"}


def test_parsed_plus_quarantined_is_everything(spark, small_dir):
    from txscreen.plans.inputs import Inputs

    inp = Inputs(spark, small_dir)
    n_valid = parse.transactions(inp.messages, inp.files).count()
    n_bad = parse.quarantine(inp.messages, inp.files).count()
    n_all = inp.messages.count() + inp.files.count()
    assert n_valid + n_bad == n_all


def test_parsing_matches_sequential_model(spark, small_dir):
    from txscreen.plans.inputs import Inputs

    inp = Inputs(spark, small_dir)
    valid, bad = model.transactions(small_dir)
    got = {
        (r["origin"], r["part_no"], r["position"]): (r["tx_dt"].replace(tzinfo=dt.timezone.utc), r["from_party_id"], r["from_party_name"], r["to_party_id"], r["to_party_name"])
        for r in inp.tx.collect()
    }
    want = {loc: (ts.replace(tzinfo=dt.timezone.utc), f, fn, t, tn) for loc, ts, f, fn, t, tn in valid}
    assert got == want
    got_bad = {(r["origin"], r["part_no"], r["position"]): r["error"] for r in parse.quarantine(inp.messages, inp.files).collect()}
    assert got_bad == dict(bad)


def test_tx_ids_are_unique_and_stable(spark, small_dir):
    from txscreen.plans.inputs import Inputs

    inp = Inputs(spark, small_dir)
    ids = parse.assign_tx_id(inp.messages, inp.files)
    assert ids.select("tx_id").distinct().count() == ids.count()
    again = parse.assign_tx_id(inp.messages.repartition(5), inp.files.repartition(3))
    assert ids.exceptAll(again).count() == 0


def test_error_summary_has_all_combinations(spark, small_dir):
    from txscreen.plans.ingestion import error_summary

    rows = error_summary(spark, small_dir).collect()
    assert len(rows) == 6
    for r in rows:
        assert 0.0 <= r["share"] <= 1.0


def test_publish_round_trip(spark, small_dir, scratch):
    """Republished lines parse back to the same payments."""
    from txscreen.plans.ingestion import publish_messages
    from txscreen.plans.inputs import Inputs

    inp = Inputs(spark, small_dir)
    msgs = publish_messages(spark, small_dir, out_dir=scratch + "/pub")
    as_records = msgs.select(
        F.lit("t").alias("topic"), F.lit(0).alias("part_no"), F.col("line_no").alias("msg_offset"),
        F.lit(None).cast("timestamp").alias("publish_ts"), F.encode("value", "UTF-8").alias("value"),
        "file_name",
    )
    back = parse.classify_messages(parse.prepare_messages(as_records.drop("file_name"), dedupe=False))
    lines = parse.parse_file_lines(inp.files)
    cols = ["tx_dt", "from_party_id", "from_party_name", "to_party_id", "to_party_name"]
    assert back.where("error is null").select(*cols).exceptAll(lines.select(*cols)).count() == 0
    assert lines.select(*cols).exceptAll(back.where("error is null").select(*cols)).count() == 0


def test_quarantine_of_clean_input_is_an_empty_table(spark, scratch):
    from txscreen.plans import ingestion

    at = dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc)
    message = bytearray(b"1;2025-03-01T10:00:00Z;2025-03-01T10:00:00Z;0000000000000000001;A;0000000000000000002;B\n")
    spark.createDataFrame([("payments", 0, 1, at, message)], source.RECORD_SCHEMA).write.parquet(f"{scratch}/payment_messages.parquet")
    spark.createDataFrame(
        [("f", 1, "2025-03-01T10:00:00Z;0000000000000000001;A;0000000000000000002;B")], "file_name string, line_no bigint, line string"
    ).write.parquet(f"{scratch}/payment_files.parquet")
    assert ingestion.quarantine(spark, scratch).count() == 0
