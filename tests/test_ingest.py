import base64
import uuid
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from brute import verdict
from cartwheel.operators import ingest
from cartwheel.plans import ingestion


def _b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def test_verdicts_match_plain_python_over_whole_table(spark, sf001):
    raw = pq.read_table(f"{sf001}/raw_records.parquet").to_pandas()
    expected = Counter()
    expected_fields = Counter()
    for seq, data in zip(raw.sequence_number, raw.data):
        cls, fields = verdict(data)
        expected[(seq, cls)] += 1
        if fields:
            expected_fields[fields] += 1
    checked = ingest.check_records(spark.read.parquet(f"{sf001}/raw_records.parquet"))
    cls = F.coalesce(ingest.reject_class(F.col("reject_reason")), F.lit("valid"))
    got = Counter((r[0], r[1]) for r in checked.select("sequence_number", cls).collect())
    assert got == expected
    got_fields = Counter(tuple(r) for r in checked.filter("is_valid").select(*ingest.EVENT_FIELDS).collect())
    assert got_fields == expected_fields


def test_edge_records(spark):
    # Hand-made payloads, invented for this test.
    good = '{"event_id": "e1", "event_type": "page_view", "session_id": "s", "client_timestamp": "2025-10-01T03:21:37+02:00"}'
    cases = {
        "ok": (_b64(good), "valid"),
        "dup_key": (_b64('{"event_id": 5, "event_id": "e", "event_type": "search", "session_id": "s", '
                         '"client_timestamp": "2025-10-01 03:21:37"}'), "valid"),
        "epoch": (_b64('{"event_id": "e", "event_type": "purchase", "session_id": "", "client_timestamp": 1759419612}'),
                  "valid"),
        "no_pad": (_b64(good).rstrip("="), "undecodable"),
        "space": (" " + _b64(good), "undecodable"),
        "empty": ("", "undecodable"),
        "not_utf8": (base64.b64encode(b"\xff\xfe{}").decode(), "undecodable"),
        "array": (_b64("[1, 2]"), "undecodable"),
        "cut": (_b64(good[:-3]), "undecodable"),
        "num_id": (_b64(good.replace('"e1"', "17")), "invalid"),
        "case": (_b64(good.replace("page_view", "Page_View")), "invalid"),
        "pad_type": (_b64(good.replace('"page_view"', '" page_view"')), "invalid"),
        "time_only": (_b64(good.replace("2025-10-01T03:21:37+02:00", "03:21:37")), "invalid"),
        "feb30": (_b64(good.replace("2025-10-01", "2025-02-30")), "invalid"),
        "bad_zone": (_b64(good.replace("+02:00", "+25:00")), "invalid"),
        "num_user": (_b64(good.replace('"session_id"', '"user_id": 3, "session_id"')), "invalid"),
        "missing_session": (_b64(good.replace('"session_id": "s", ', "")), "invalid"),
    }
    rows = [(k, v[0]) for k, v in cases.items()]
    df = spark.createDataFrame(rows, "sequence_number string, data string") \
        .withColumn("arrival_timestamp", F.current_timestamp())
    checked = ingest.check_records(df)
    got = {r[0]: r[1] for r in checked.select(
        "sequence_number", F.coalesce(ingest.reject_class(F.col("reject_reason")), F.lit("valid"))).collect()}
    assert got == {k: v[1] for k, v in cases.items()}
    for name, _ in rows:
        assert verdict(cases[name][0])[0] == cases[name][1], name


def test_enrich_and_publish_round_trip(spark, sf0001, tmp_path):
    processed, rejects = ingest.ingest(spark.read.parquet(f"{sf0001}/raw_records.parquet"))
    rows = processed.collect()
    ids = [r["processing_id"] for r in rows]
    assert len(set(ids)) == len(ids)
    assert all(str(uuid.UUID(i)) == i for i in ids)
    assert processed.count() + rejects.count() == spark.read.parquet(f"{sf0001}/raw_records.parquet").count()
    topic = str(tmp_path / "topic")
    ingestion.publish(processed, topic, batch_id=3)
    ingestion.publish(processed, topic, batch_id=3)  # a retried batch replaces its own partition
    messages = spark.read.parquet(topic)
    assert messages.count() == len(rows)
    back = ingest.parse_messages(messages)
    assert Counter(tuple(r) for r in back.collect()) == Counter(
        (r["event_type"], r["product_id"], r["session_id"], r["client_timestamp"]) for r in rows)
    sample = messages.first()["value"]
    assert '"user_id":' in sample and sample.count("Z\"") >= 2


def test_archive_layout_and_backfill_range(spark, tmp_path):
    from datetime import datetime

    good = _b64('{"event_id": "e", "event_type": "search", "session_id": "s", "client_timestamp": 1759419612}')
    rows = [("1", datetime(2026, 1, 1, 0, 5), good), ("2", datetime(2026, 1, 1, 0, 5), good),
            # Deliberately corrupted payload, made up for this test.
            ("3", datetime(2026, 1, 7, 23, 59), "not base64!"), ("4", datetime(2026, 1, 8, 0, 0), good),
            ("5", datetime(2025, 12, 31, 23, 59, 59), good)]
    raw = spark.createDataFrame(rows, "sequence_number string, arrival_timestamp timestamp, data string")
    path = str(tmp_path / "archive")
    ingestion.archive(raw, path)
    back = ingestion.read_archive(spark, path)
    got = Counter((r["year"], r["month"], r["day"], r["hour"], r["value"]) for r in back.collect())
    assert got[("2026", "01", "01", "00", good)] == 2
    assert got[("2026", "01", "07", "23", "not base64!")] == 1
    assert sum(got.values()) == len(rows)
    assert any(p.suffix == ".gz" for p in (tmp_path / "archive").rglob("*.gz"))
    rejects = str(tmp_path / "rejects")
    out = ingestion.backfill(spark, path, "2026-01-01T00:00:00Z", "2026-01-08T00:00:00Z", quarantine_path=rejects)
    assert out.count() == 2
    assert spark.read.parquet(rejects).count() == 1
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_summary_adds_up(spark, sf001):
    checked = ingest.check_records(spark.read.parquet(f"{sf001}/raw_records.parquet"))
    row = ingest.ingestion_summary(checked).first()
    assert row["records"] == row["valid"] + row["undecodable"] + row["invalid"]
    report = ingestion.reject_report_by_hour(spark, sf001).agg(F.sum("records")).first()[0]
    assert report == row["undecodable"] + row["invalid"]


def test_replay_mode_is_reproducible(spark, sf0001):
    from datetime import datetime, timezone

    clock = datetime(2026, 1, 1, tzinfo=timezone.utc)
    checked = ingest.check_records(spark.read.parquet(f"{sf0001}/raw_records.parquet"))
    a = ingest.processed_events(checked, clock, replay_key="sequence_number").collect()
    b = ingest.processed_events(checked, clock, replay_key="sequence_number").collect()
    assert Counter(tuple(r) for r in a) == Counter(tuple(r) for r in b)
    assert all(str(uuid.UUID(r["processing_id"])) == r["processing_id"] for r in a)
    assert {r["server_timestamp"] for r in a} == {clock.replace(tzinfo=None)}


def test_decoded_text_and_object_flag_match_plain_python(spark, sf001):
    from brute import decode

    raw = pq.read_table(f"{sf001}/raw_records.parquet").to_pandas()
    expected = Counter()
    for seq, data in zip(raw.sequence_number, raw.data):
        text, obj = decode(data)
        expected[(seq, text, obj is not None)] += 1
    got = Counter(tuple(r) for r in ingestion.decode_records(spark, sf001)
                  .select("sequence_number", "payload", "is_json_object").collect())
    assert got == expected


def test_the_client_timestamp_is_parsed_once(spark):
    raw = spark.createDataFrame([("e30=",)], "data string")
    plan = ingest.check_records(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("make_timestamp") == 1
