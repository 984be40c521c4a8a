"""Tests for sizing the write parallelism of fact tables that expand to monthly rows."""

import pytest
from pyspark.sql import functions as F
from churnmart.config import DEFAULTS
from churnmart.operators import facts
from churnmart.operators.cleaning import CleanLayer
from churnmart.sources.readers import read_raw_parquet
from tests.comparison import assert_same_rows

EXPANDED_FACT_TABLES = [
    "fact_subscription_revenue",
    "fact_account_monthly",
    "fact_customer_health",
]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_task_count_does_not_affect_results_with_duplicate_and_null_ids(
    request, spark, tables
):
    read_raw = read_raw_parquet(spark, request.getfixturevalue(tables))

    def read_with_duplicate_and_null_ids(entity):
        df = read_raw(entity)
        null_ids = {
            name: F.lit(None).cast("string")
            for name in df.columns
            if name.endswith("_id")
        }
        return df.union(df).union(df.withColumns(null_ids))

    clean = CleanLayer.from_raw(read_with_duplicate_and_null_ids)
    usage_df = facts.aggregate_monthly_usage(clean, DEFAULTS.calendar)
    for build_fact, inputs in (
        (facts.fact_subscription_revenue, [clean]),
        (facts.fact_account_monthly, [clean]),
        (facts.fact_customer_health, [clean, usage_df]),
    ):
        assert_same_rows(build_fact(*inputs, tasks=5), build_fact(*inputs))
