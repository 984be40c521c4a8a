"""Tests for physical plan properties that determine whether a query scales to large tables."""

import inspect
import re

import pytest

from churnmart.queries import accounts, behaviour, churn, legacy, star
from churnmart.queries.catalog import get_all_queries

READ_ONLY_QUERIES = [
    query
    for query in get_all_queries().values()
    if "output" not in inspect.signature(query).parameters
    and "topics" not in query.__name__
]


@pytest.fixture
def plan_of(cluster_like, small_dir, capsys):
    def explain(query, mode="simple"):
        query(cluster_like, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", READ_ONLY_QUERIES)
def test_plan_has_no_python_udfs_or_keyless_joins(plan_of, query):
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan_of(query)
    )


@pytest.mark.parametrize(
    "query",
    [
        star.clean_feature_usage,
        star.dim_subscription,
        star.fact_subscription_revenue,
        star.fact_support_interactions,
    ],
)
def test_row_wise_queries_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


@pytest.mark.parametrize(
    ("query", "shuffles", "subscription_scans"),
    [
        (accounts.customer_360_account, 9, 2),
        (accounts.customer_360_subscription, 9, 2),
        (star.fact_customer_health, 9, 1),
        (star.fact_feature_adoption, 6, 1),
        (behaviour.account_health_trend, 6, 1),
    ],
)
def test_expensive_queries_meet_shuffle_and_scan_limits(
    plan_of, query, shuffles, subscription_scans
):
    assert plan_of(query).count("Exchange hashpartitioning") <= shuffles
    assert (
        plan_of(query, "formatted").count("raw_subscriptions.parquet")
        == subscription_scans
    )


@pytest.mark.parametrize(
    "query",
    [
        star.fact_account_monthly,
        star.fact_customer_health,
        legacy.legacy_account_monthly,
        legacy.legacy_customer_health,
    ],
)
def test_dense_facts_explode_months_after_last_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.rindex("Generate") < plan.index("Exchange")


def test_calendar_filter_is_pushed_down_and_columns_are_pruned(plan_of):
    adoption_plan = plan_of(star.fact_feature_adoption, "formatted")
    assert "GreaterThanOrEqual(usage_date,2023-01-01)" in adoption_plan
    risk_plan = plan_of(accounts.account_risk, "formatted")
    assert (
        "struct<subscription_id:string,usage_date:date,feature_name:string>"
        in risk_plan
    )


@pytest.mark.parametrize(
    "query", [churn.top_accounts_at_risk, churn.churn_feedback_terms]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query))
