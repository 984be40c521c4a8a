"""Business rules that derive scores and bands from account metrics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnmart.config import RiskRule
from churnmart.functions.numbers import flag, coalesce_zero

HIGH_PRIORITIES = ("high", "urgent")
FAST_RESOLUTION_HOURS = 24

# Days after signup at which adoption is measured, and the feature count of an active user.
EARLY_USAGE_DAYS = 14
ADOPTION_DAYS = 30
ACTIVE_USER_FEATURES = 5

# Churn up to this many months after signup is early; a cohort older than this is mature.
EARLY_CHURN_MONTHS = 12
MATURE_COHORT_MONTHS = 12

# Risk levels keyed by minimum score. "Elevated Risk" intentionally ranks above "High-Risk".
RISK_LEVELS = {80: "Elevated Risk", 50: "High-Risk", 20: "Moderate Risk"}
LOWEST_RISK_LEVEL = "Low Risk"

# Health scores keyed by minimum mean satisfaction.
HEALTH_WITHOUT_TICKETS = 100
HEALTH_BY_SATISFACTION = {4: 80, 3: 60, 2: 40}
LOWEST_HEALTH = 20
HEALTH_SCORES = (
    HEALTH_WITHOUT_TICKETS,
    *HEALTH_BY_SATISFACTION.values(),
    LOWEST_HEALTH,
)

# Band labels keyed by inclusive upper bound in months; None is the open-ended band.
LIFESPAN_BANDS = {
    12: "New Account (1 year or less)",
    36: "Emerging Account (1-3 years)",
    60: "Established Account (3-5 years)",
    None: "Legacy Account (5+ years)",
}
CHURN_STAGES = {
    6: "Early (6 months or less)",
    12: "First Year (12 months or less)",
    18: "Mid Churn (13-18 months)",
    24: "Second Year (19-24 months)",
    None: "Late Churn (2+ years)",
}
COHORT_BUCKETS = {
    3: "0-3 Months",
    6: "3-6 Months",
    12: "6-12 Months",
    24: "12-24 Months",
    None: "24+ Months",
}
UNKNOWN_LIFESPAN = "Active Account"
UNKNOWN_CHURN_STAGE = "Active"


def _first_match(cases: Iterable[tuple[Column, object]], default: object) -> Column:
    (condition, value), *rest = cases
    case_expr = F.when(condition, value)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def _assign_band(months: Column, bands: dict[int | None, str], unknown: str) -> Column:
    cases = [
        (months.isNotNull() if upper_bound is None else months <= upper_bound, label)
        for upper_bound, label in bands.items()
    ]
    return _first_match(cases, unknown)


def _grade_by_threshold(
    value: Column, cutoffs: dict[int, object], default: object
) -> Column:
    return _first_match(
        [(value >= cutoff, grade) for cutoff, grade in cutoffs.items()], default
    )


def is_high_priority(priority: Column) -> Column:
    """Check whether a ticket's priority is high or urgent."""
    return priority.isin(*HIGH_PRIORITIES)


def is_resolved_fast(reported_hours: Column) -> Column:
    """Check whether the reported resolution time is strictly under 24 hours."""
    return reported_hours < FAST_RESOLUTION_HOURS


def is_early_use(
    usage_date: Column, signup_date: Column, days: int = ADOPTION_DAYS
) -> Column:
    """Check whether usage is at most `days` days after signup. Usage before signup also counts."""
    return usage_date <= F.date_add(signup_date, days)


def risk_signals(
    used_early: Column,
    high_priority_tickets: Column,
    total_tickets: Column,
    rule: RiskRule,
) -> dict[str, Column]:
    """Return the three 0/1 risk signals, keyed as in `RiskRule.points`. Null metrics count as 0."""
    return {
        "no_early_usage": 1 - flag(used_early),
        "high_priority": flag(
            coalesce_zero(high_priority_tickets) >= rule.min_high_priority_tickets
        ),
        "ticket_volume": flag(coalesce_zero(total_tickets) >= rule.min_total_tickets),
    }


def risk_score(signals: dict[str, Column], rule: RiskRule) -> Column:
    """Sum the points of the triggered `risk_signals`."""
    return sum(signals[name] * points for name, points in rule.points.items())


def risk_level(score: Column) -> Column:
    """Return the first of the `RISK_LEVELS` whose threshold the score meets."""
    return _grade_by_threshold(score, RISK_LEVELS, LOWEST_RISK_LEVEL)


def health_score(tickets: Column, mean_satisfaction: Column) -> Column:
    """Score health by satisfaction. A month without tickets scores above perfect satisfaction."""
    score = _grade_by_threshold(
        mean_satisfaction, HEALTH_BY_SATISFACTION, LOWEST_HEALTH
    )
    return F.when(tickets > 0, score).otherwise(HEALTH_WITHOUT_TICKETS)


def lifespan_category(months: Column) -> Column:
    """Assign a lifespan band. A negative lifespan falls in the first band."""
    return _assign_band(months, LIFESPAN_BANDS, unknown=UNKNOWN_LIFESPAN)


def churn_category(months_to_churn: Column) -> Column:
    """Assign a churn stage. Accounts without a signup date are "Active", even if churned."""
    return _assign_band(months_to_churn, CHURN_STAGES, unknown=UNKNOWN_CHURN_STAGE)


def cohort_bucket(months_since_signup: Column) -> Column:
    """Assign a cohort age bucket. Accounts without a signup date fall in the oldest bucket."""
    return _assign_band(
        months_since_signup, COHORT_BUCKETS, unknown=COHORT_BUCKETS[None]
    )


def binary_churn_stage(months_to_churn: Column) -> Column:
    """Classify churn as early or late; return null if the time to churn is unknown."""
    return F.when(months_to_churn <= EARLY_CHURN_MONTHS, "early").when(
        months_to_churn.isNotNull(), "late"
    )
