"""Spark SQL definitions of the two Customer 360 views, since a catalog stores views only as SQL.

All thresholds and labels come from `scoring`, and tests verify parity with `customer360`.
"""

from __future__ import annotations

from churnmart.config import DEFAULTS, Settings
from churnmart.functions import scoring
from churnmart.operators import customer360 as c360


def _month_diff_sql(start: str, end: str) -> str:
    return f"(year({end}) - year({start})) * 12 + month({end}) - month({start})"


def _band_case_sql(
    months: str, bands: dict[int | None, str], default_label: str
) -> str:
    conditions = {
        f"<= {limit}" if limit else "IS NOT NULL": label
        for limit, label in bands.items()
    }
    cases = " ".join(
        f"WHEN {months} {condition} THEN '{label}'"
        for condition, label in conditions.items()
    )
    return f"CASE {cases} ELSE '{default_label}' END"


def _build_behaviour_ctes(database: str, settings: Settings) -> str:
    """Build the CTEs ending in `behaviour`, which holds each account's metrics and risk score."""
    risk_config = settings.risk
    risk_level_cases = " ".join(
        f"WHEN risk_score >= {min_score} THEN '{level}'"
        for min_score, level in scoring.RISK_LEVELS.items()
    )

    def build_feature_count_sql(days: int) -> str:
        early_uses = f"filter(first_uses, day -> day <= date_add(signup_date, {days}))"
        return f"coalesce(array_size({early_uses}), 0L)"

    return f"""
        subscription_features AS (
            SELECT subscription_id, feature_name, min(usage_date) AS first_use
            FROM {database}.clean_feature_usage WHERE feature_name IS NOT NULL GROUP BY ALL
        ),
        account_features AS (
            SELECT account_id, feature_name, min(first_use) AS first_use
            FROM subscription_features JOIN {database}.clean_subscriptions USING (subscription_id)
            GROUP BY ALL
        ),
        adoption AS (
            SELECT account_id, collect_list(first_use) AS first_uses
            FROM account_features GROUP BY ALL
        ),
        support AS (
            SELECT
                account_id,
                count(*) AS tickets,
                count_if(priority IN {scoring.HIGH_PRIORITIES}) AS urgent,
                sum(datediff(closed_at, submitted_at)) div nullif(count(closed_at), 0) AS days
            FROM {database}.clean_support_tickets GROUP BY ALL
        ),
        behaviour AS (
            SELECT
                {", ".join(c360.IDENTITY_COLUMNS)},
                {build_feature_count_sql(scoring.EARLY_USAGE_DAYS)} AS feature_usage_first_14d,
                {build_feature_count_sql(scoring.ADOPTION_DAYS)} AS feature_usage_first_30d,
                coalesce(tickets, 0) AS total_tickets,
                coalesce(urgent, 0) AS high_priority_tickets,
                coalesce(days, 0) AS avg_resolution_days,
                int(feature_usage_first_14d > 0) AS features_used_in_first_14d,
                int(feature_usage_first_30d > 0) AS features_used_in_first_30d,
                int(feature_usage_first_30d >= {scoring.ACTIVE_USER_FEATURES}) AS active_user,
                {risk_config.no_early_usage_points} * int(feature_usage_first_30d = 0)
                    + {risk_config.high_priority_points}
                        * int(high_priority_tickets >= {risk_config.min_high_priority_tickets})
                    + {risk_config.ticket_volume_points} * int(total_tickets >= {risk_config.min_total_tickets})
                    AS risk_score,
                CASE {risk_level_cases} ELSE '{scoring.LOWEST_RISK_LEVEL}' END AS risk_level
            FROM {database}.clean_accounts
            LEFT JOIN adoption USING (account_id)
            LEFT JOIN support USING (account_id)
        )
    """


def _build_assessment_select(columns: list[str], mrr: str, arr: str, as_of: str) -> str:
    """Build the final SELECT over `combined`, adding lifecycle, cohort and lost revenue columns."""
    lifespan = _band_case_sql(
        "account_lifespan_months", scoring.LIFESPAN_BANDS, scoring.UNKNOWN_LIFESPAN
    )
    stage = _band_case_sql(
        "months_to_churn", scoring.CHURN_STAGES, scoring.UNKNOWN_CHURN_STAGE
    )
    bucket = _band_case_sql(
        "cohort_number", scoring.COHORT_BUCKETS, scoring.COHORT_BUCKETS[None]
    )
    return f"""
        SELECT {", ".join(columns)}
        FROM (
            SELECT
                *,
                if(churn_date IS NULL, NULL, 1) AS is_churned,
                coalesce(datediff({as_of}, counted_from), 0) AS days_since_churn,
                {_month_diff_sql("signup_date", "churn_date")} AS months_to_churn,
                {_month_diff_sql("signup_date", as_of)} AS cohort_number,
                {_month_diff_sql("churn_date", as_of)} AS months_since_churn,
                coalesce(months_to_churn, cohort_number) AS account_lifespan_months,
                {lifespan} AS account_lifespan_category,
                {stage} AS churn_category,
                {bucket} AS cohort_bucket,
                trunc(signup_date, 'month') AS cohort_month,
                months_to_churn AS cohort_age,
                if(churn_date IS NULL, 0, {mrr} * months_since_churn) AS estimated_mrr_churned,
                if(churn_date IS NULL, 0, {arr} * months_since_churn) AS estimated_arr_churned
            FROM combined
        )
    """


def build_view_queries(database: str, settings: Settings = DEFAULTS) -> dict[str, str]:
    """Return each view's SQL query over the clean tables in `database`, keyed by view name."""
    as_of = f"DATE'{settings.as_of}'"
    behaviour_ctes = _build_behaviour_ctes(database, settings)
    account_query = f"""
        WITH {behaviour_ctes},
        revenue AS (
            SELECT
                account_id,
                count(*) AS terms,
                sum(mrr_amount) AS mrr,
                sum(arr_amount) AS arr,
                min(start_date) AS first_subscription_start_date,
                max(end_date) AS last_subscription_end_date
            FROM {database}.clean_subscriptions GROUP BY ALL
        ),
        churn AS (
            SELECT
                account_id,
                min(churn_date) AS counted_from,
                max(churn_date) AS churn_date,
                max(reason_code) AS reason_code,
                sum(refund_amount_usd) AS refunds
            FROM {database}.clean_churn_events GROUP BY ALL
        ),
        combined AS (
            SELECT
                *,
                coalesce(terms, 0) AS total_subscriptions,
                coalesce(mrr, 0) AS total_mrr_amount,
                coalesce(arr, 0) AS total_arr_amount,
                coalesce(refunds, 0) AS total_refund_amount_usd
            FROM behaviour LEFT JOIN revenue USING (account_id) LEFT JOIN churn USING (account_id)
        )
        {_build_assessment_select(c360.ACCOUNT_VIEW_COLUMNS, "total_mrr_amount", "total_arr_amount", as_of)}
    """
    subscription_query = f"""
        WITH {behaviour_ctes},
        combined AS (
            SELECT *, churn_date AS counted_from
            FROM behaviour
            LEFT JOIN {database}.clean_subscriptions USING (account_id)
            LEFT JOIN {database}.clean_churn_events USING (account_id)
        )
        {_build_assessment_select(c360.SUBSCRIPTION_VIEW_COLUMNS, "mrr_amount", "arr_amount", as_of)}
    """
    return {
        "customer_360_account": account_query,
        "customer_360_subscription": subscription_query,
    }
