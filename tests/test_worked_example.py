"""Tests against hand-computed results to catch bugs shared by the Spark code and reference SQL."""

from datetime import date
from decimal import Decimal

import pytest

from churnmart import Calendar, RiskRule, Settings
from churnmart.queries import accounts, churn, legacy, star
from tests.comparison import index_by_key, collect_records
from tests.tables import build_worked_example, write_tables

SETTINGS = Settings(as_of=date(2025, 1, 15))


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **build_worked_example())


def values(row, columns):
    return tuple(row[name] for name in columns.split())


def test_account_view(spark, example):
    view = index_by_key(
        accounts.customer_360_account(spark, example, SETTINGS), "account_id"
    )
    expected = {
        "total_subscriptions": [2, 1, 0],
        "total_mrr_amount": [350, 500, 0],
        "last_subscription_end_date": [date(2023, 8, 1), None, None],
        "feature_usage_first_14d": [2, 0, 0],
        "feature_usage_first_30d": [3, 0, 0],
        "high_priority_tickets": [0, 3, 0],
        "avg_resolution_days": [0, 1, 0],
        "churn_date": [date(2024, 2, 1), None, date(2024, 3, 10)],
        "is_churned": [1, None, 1],
        "reason_code": ["support", None, "support"],
        "days_since_churn": [533, 0, 311],
        "total_refund_amount_usd": [Decimal("15.50"), 0, 0],
        "risk_score": [0, 80, 50],
        "risk_level": ["Low Risk", "Elevated Risk", "High-Risk"],
        "account_lifespan_months": [13, 2, None],
        "churn_category": ["Mid Churn (13-18 months)", "Active", "Active"],
        "months_since_churn": [11, None, 10],
        "estimated_mrr_churned": [3850, 0, 0],
        "estimated_arr_churned": [46200, 0, 0],
        "cohort_number": [24, 2, None],
        "cohort_bucket": ["12-24 Months", "0-3 Months", "24+ Months"],
    }
    assert {
        name: [view[a][name] for a in sorted(view)] for name in expected
    } == expected
    assert index_by_key(spark.table("customer_360_account"), "account_id") == view


def test_subscription_view(spark, example):
    view = index_by_key(
        accounts.customer_360_subscription(spark, example, SETTINGS),
        "subscription_id",
        "churn_date",
    )
    assert {key: row["estimated_mrr_churned"] for key, row in view.items()} == {
        ("sub1", date(2023, 8, 1)): 1700,
        ("sub1", date(2024, 2, 1)): 1100,
        ("sub2", date(2023, 8, 1)): 4250,
        ("sub2", date(2024, 2, 1)): 2750,
        ("sub3", None): 0,
        (None, date(2024, 3, 10)): None,
    }


def test_row_counts_at_declared_and_legacy_grain(spark, example):
    audit = index_by_key(
        legacy.grain_inflation_audit(spark, example, SETTINGS), "table_name"
    )
    assert {
        name: values(row, "declared_rows literal_rows") for name, row in audit.items()
    } == {
        "dim_reason": (2, 3),
        "fact_subscription_revenue": (31, 3),
        "fact_churn_events": (3, 11),
        "fact_feature_usage": (4, 6),
        "fact_account_monthly": (75, 2238),
        "fact_feature_adoption": (3, 4),
        "fact_customer_health": (108, 3288),
        "customer_360_subscription": (6, 10),
    }


@pytest.mark.parametrize(
    ("query", "count"),
    [
        (star.fact_subscription_revenue, 31),
        (star.fact_feature_usage, 4),
        (legacy.legacy_subscription_revenue, 3),
        (legacy.legacy_feature_usage, 6),
        (legacy.legacy_account_monthly, 2238),
        (legacy.legacy_feature_adoption, 4),
        (legacy.legacy_customer_health, 3288),
        (legacy.legacy_customer_360_subscription, 10),
    ],
)
def test_table_row_counts(spark, example, query, count):
    assert (
        sum(
            row.get("copies", 1)
            for row in collect_records(query(spark, example, SETTINGS))
        )
        == count
    )


def test_churn_event_uses_most_recently_started_subscription(spark, example):
    fact = index_by_key(
        star.fact_churn_events(spark, example, SETTINGS), "churn_event_id"
    )
    columns = "plan_at_churn mrr_at_churn seats_at_churn reason_key months_to_churn"
    assert {event_id: values(row, columns) for event_id, row in fact.items()} == {
        "evt1": ("pro", 250, 10, 2, 7),
        "evt2": ("pro", 250, 10, 1, 13),
        "evt3": (None, None, None, 2, None),
    }


def test_resolved_within_24h_excludes_exactly_24_hours(spark, example):
    ticket = index_by_key(star.fact_support_interactions(spark, example), "ticket_id")[
        "tkt1"
    ]
    columns = "is_weekend resolution_time_hours_actual resolved_within_24h"
    assert values(ticket, columns) == (1, 24, 0)


def test_snapshot_includes_ended_subscriptions_and_stops_at_as_of_month(spark, example):
    fact = index_by_key(
        star.fact_account_monthly(spark, example, SETTINGS), "account_id", "date_key"
    )
    columns = "has_active_subscription current_plan_tier churned_this_month account_tenure_months"
    assert len(fact) == 75
    assert values(fact["acc1", 20230301], columns) == (1, "basic", 0, 2)
    assert values(fact["acc1", 20230801], columns) == (1, "pro", 1, 7)
    assert values(fact["acc2", 20241001], columns) == (0, None, 0, -1)


def test_adoption_combines_beta_and_regular_usage(spark, example):
    fact = index_by_key(
        star.fact_feature_adoption(spark, example), "date_key", "feature_name"
    )
    assert values(fact[20230201, "export"], "total_usage_count days_used") == (7, 2)


def test_health_treats_null_satisfaction_score_as_zero(spark, example):
    fact = index_by_key(
        star.fact_customer_health(spark, example, SETTINGS), "account_id", "date_key"
    )
    columns = "avg_resolution_time_hours avg_satisfaction_score health_score"
    assert len(fact) == 108
    assert values(fact["acc2", 20241101], columns) == (27, 3, 60)


def test_calendar_and_risk_rule_are_configurable(spark, example):
    settings = Settings(
        calendar=Calendar(date(2022, 12, 1), date(2023, 2, 28)),
        risk=RiskRule(no_early_usage_points=5, min_total_tickets=3),
    )
    usage = collect_records(star.fact_feature_usage(spark, example, settings))
    assert sorted(row["date_key"] for row in usage) == [20221231, 20230214, 20230215]
    risk = index_by_key(accounts.account_risk(spark, example, settings), "account_id")
    assert [risk[account_id]["risk_score"] for account_id in sorted(risk)] == [0, 55, 5]


def test_ten_point_retention_gain_reduces_acquisition_need_by_25_percent(
    spark, tmp_path
):
    ids = [{"account_id": f"a{n}"} for n in range(100)]
    subscription = {"start_date": "2024-01-01", "arr_amount": "1200"}
    data_dir = write_tables(
        tmp_path,
        raw_accounts=ids,
        raw_subscriptions=[
            {"subscription_id": row["account_id"], **row, **subscription} for row in ids
        ],
        raw_churn_events=[
            {"churn_event_id": row["account_id"], **row, "churn_date": "2025-01-01"}
            for row in ids[:70]
        ],
    )
    acquisition_df = churn.acquisition_need_by_retention(spark, data_dir).filter(
        "all_tiers"
    )
    accounts_needed = {
        gain: row["accounts_needed"]
        for gain, row in index_by_key(acquisition_df, "retention_gain").items()
    }
    assert accounts_needed == {0.0: 100, 0.05: 86, 0.1: 75, 0.2: 60}
