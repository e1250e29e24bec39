"""Jobs that hand their results on: silver events over several loads, features from snapshot to lookup."""

from pyspark.sql import functions as F

from cartwheel.plans import ingestion, retraining, store, user_features
from cartwheel.sources.tables import read_named


def test_silver_events_do_not_depend_on_how_records_are_loaded(spark, sf001, tmp_path):
    raw, products = read_named(spark, sf001, "raw_records"), read_named(spark, sf001, "products")
    cut = raw.selectExpr("timestamp_micros(cast(avg(unix_micros(arrival_timestamp)) as bigint)) as t").first().t
    path = str(tmp_path / "silver")
    ingestion.append_silver_events(raw.where(F.col("arrival_timestamp") < cut), products, path)
    ingestion.append_silver_events(raw.where(F.col("arrival_timestamp") >= cut), products, path)
    again = ingestion.append_silver_events(raw, products, path)
    whole = ingestion.build_silver_events(spark, sf001)
    assert whole.count() == again.count() == again.select("event_id").distinct().count() > 0
    assert whole.exceptAll(again).isEmpty()


def test_served_features_are_the_published_ones(spark, sf001):
    served = store.refresh_and_serve_user_features(spark, sf001)
    published = user_features.build_user_features(spark, sf001)
    columns = ["lifetime_purchase_count", "avg_order_value_90d", "days_since_last_purchase", "preferred_product_category",
               "event_timestamp"]
    expected = (read_named(spark, sf001, "prediction_log").select("request_id", "user_id")
                .join(published.select("user_id", *columns), "user_id", "left").select("request_id", "user_id", *columns))
    assert served.exceptAll(expected).isEmpty() and expected.exceptAll(served).isEmpty()
    assert not served.where("lifetime_purchase_count > 0").isEmpty()


def test_retraining_covers_every_outcome_and_stages_a_useful_model(spark, sf001, tmp_path):
    report = retraining.retrain_from_feature_store(spark, sf001, str(tmp_path / "run")).first()
    outcomes = read_named(spark, sf001, "session_outcomes")
    users = outcomes.alias("o").join(read_named(spark, sf001, "user_feature_rows").alias("f"), F.expr(
        "o.user_id = f.user_id and f.event_timestamp <= o.event_timestamp "
        "and f.event_timestamp >= o.event_timestamp - interval 90 days"), "left_semi")
    assert (report.rows, report.rows_with_user_features) == (outcomes.count(), users.count())
    assert 0 < report.validation_rows < report.rows
    assert report.validation_auc > 0.6 and report.staged == (report.is_better and report.checks_passed)
    assert spark.read.parquet(str(tmp_path / "run/model/stage")).first().stage == ("Staging" if report.staged else "None")
