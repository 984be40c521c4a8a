"""Hand-computed edge cases for the legacy tables that typical data does not cover."""

from pyspark.sql import functions as F

from churnmart.operators import migration
from churnmart.queries import legacy
from churnmart.queries.inputs import read_clean
from tests.tables import rows, write_tables


def test_usage_keyed_by_account_id_inflates_ticket_counts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_accounts=[{"account_id": "a"}],
        raw_support_tickets=rows(
            "ticket_id account_id submitted_at escalation_flag",
            *((ticket_id, "a", "2024-03-05", True) for ticket_id in "12"),
        ),
        raw_feature_usage=rows(
            "subscription_id usage_date", *[("a", "2024-03-09")] * 3
        ),
    )
    (row,) = (
        legacy.legacy_customer_health(spark, data_dir)
        .filter("date_key = 20240320")
        .collect()
    )
    assert (row.support_ticket_count, row.escalation_count) == (6, 6)


def test_audit_row_count_is_exact_beyond_64_bits(spark, empty_dir):
    day = F.lit("2024-01-01").cast("date")
    clean = read_clean(spark, empty_dir)
    join_keys = {"account_id": F.lit("a"), "reason_code": F.lit("x")}
    skewed_df = spark.range(100_000).withColumns(
        join_keys | {"start_date": day, "churn_date": day}
    )
    skewed_layer = clean.replacing(
        subscriptions=clean.subscriptions.unionByName(
            skewed_df, allowMissingColumns=True
        ),
        churn_events=clean.churn_events.unionByName(
            skewed_df, allowMissingColumns=True
        ),
    )
    audit_df = migration.audit_grain_inflation(skewed_layer).filter(
        "table_name = 'fact_churn_events'"
    )
    assert audit_df.collect() == [("fact_churn_events", 100_000, 10**20)]
