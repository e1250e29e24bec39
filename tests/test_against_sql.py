"""Every job that has reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from cartwheel.plans import  user_features
from cartwheel.testing import diff


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_backfill_matches_per_day_sql(spark, tables, request):
    tables_dir = request.getfixturevalue("sf001") if tables == "sf0.01" else request.getfixturevalue("odd")
    got = user_features.backfill_user_features(spark, tables_dir).drop("created_timestamp")
    missing, extra = diff(got, user_features.BACKFILL_USER_FEATURES_SQL, tables_dir, digits=4)
    assert not missing and not extra


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_combined_user_features_equal_single_feature_sql(spark, tables, request):
    from cartwheel.operators import user_features as uf
    from cartwheel.sources.tables import read_named

    tables_dir = request.getfixturevalue("sf001") if tables == "sf0.01" else request.getfixturevalue("odd")
    parts = [user_features.LIFETIME_PURCHASE_COUNT_SQL, user_features.AVG_ORDER_VALUE_90D_SQL,
             user_features.DAYS_SINCE_LAST_PURCHASE_SQL, user_features.PREFERRED_PRODUCT_CATEGORY_SQL]
    ctes = ", ".join(f"q{i} AS ({sql})" for i, sql in enumerate(parts))
    combined = (f"WITH {ctes} SELECT q0.user_id, lifetime_purchase_count, avg_order_value_90d, "
                "days_since_last_purchase, preferred_product_category FROM q0 JOIN q1 USING (user_id) "
                "JOIN q2 USING (user_id) JOIN q3 USING (user_id)")
    got = uf.user_features(read_named(spark, tables_dir, "silver_events"), user_features.AS_OF,
                           read_named(spark, tables_dir, "products"))
    missing, extra = diff(got, combined, tables_dir)
    assert not missing and not extra
