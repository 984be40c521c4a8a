"""Boundary-value tests for column expressions. The malformed values are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnmart import Calendar, RiskRule
from churnmart.config import month_end, month_index
from churnmart.functions import dates, numbers, scoring, text
from churnmart.operators.dimensions import dim_date
from tests.comparison import index_by_key, collect_records


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of `cases` (scalar or tuple) to its expected value."""

    def assert_cases(build_expr, cases):
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        columns = {f"c{i}": values for i, values in enumerate(zip(*inputs))}
        result_col = build_expr(*map(F.col, columns)).alias("result")
        actual = collect_records(
            spark.createDataFrame(pa.table(columns)).select(result_col)
        )
        assert dict(zip(cases, (row["result"] for row in actual))) == cases

    return assert_cases


def test_parse_date_requires_full_format_and_valid_date(check):
    invalid = [
        "2024",
        "2024-2-3",
        "2023-02-29",
        "0000-01-01",
        "31/01/2024",
        "2024-02-03 x",
    ]
    invalid += ["2024-02-03 24:00:00", "2024-02-03T10:11:12", "2024-02-03\n", "", None]
    valid = {"2024-02-29": date(2024, 2, 29), "0001-01-01 23:59:59": date(1, 1, 1)}
    check(text.parse_date, valid | dict.fromkeys(invalid))


def test_parse_timestamp_defaults_to_midnight(check):
    cases = {
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30": None,
        "2024-03-10 02:30:00.5": None,
    }
    check(text.parse_timestamp, cases)


def test_integer_parsers_require_ascii_digits_within_range(check):
    invalid = dict.fromkeys(["12.0", "1e3", "2147483648", "５", "5\t", "+", ""])
    check(text.parse_int, {"+12": 12, "007": 7, "-2147483648": -(2**31)} | invalid)
    check(
        text.parse_unsigned_byte,
        {"0": 0, "200": 200, "255": 255, "256": None, "-1": None},
    )


def test_parse_amount_rounds_to_cents_half_away_from_zero(check):
    valid = {"1.005": "1.01", "-1.005": "-1.01", "1.0049": "1", ".5": "0.5", "5.": "5"}
    invalid = dict.fromkeys(["99999999.995", "100000000", "$9.50", "1e3", "9,50", "."])
    check(text.parse_amount, {k: Decimal(v) for k, v in valid.items()} | invalid)


def test_parse_boolean_accepts_only_true_false_one_and_zero(check):
    invalid = dict.fromkeys(["yes", "t", "N", "2", "01"])
    check(
        text.parse_boolean,
        {"tRuE": True, "1": True, "FALSE": False, "0": False} | invalid,
    )


def test_label_lowercases_and_trims_spaces_but_not_other_whitespace(check):
    check(
        text.label,
        {" HÔTEL  ": "hôtel", "Pro\t": "pro\t", "a\xa0": "a\xa0", "": "", None: None},
    )


def test_months_crossed_counts_calendar_boundaries(check):
    cases = {
        (date(2024, 1, 31), date(2024, 2, 1)): 1,
        (date(2024, 1, 1), date(2024, 1, 31)): 0,
        (date(2024, 1, 1), date(2023, 12, 31)): -1,
        (date(2024, 1, 1), None): None,
    }
    check(dates.months_crossed, cases)


def test_hours_since_midnight_rounds_down(check):
    day = date(2024, 3, 10)
    cases = {
        (day, datetime(2024, 3, 11, 0, 30)): 24,
        (day, datetime(2024, 3, 9, 23, 30)): -1,
    }
    check(dates.hours_since_midnight, cases)


def test_integer_mean_truncates_toward_zero(check):
    large_total = 2**62 + 1
    cases = {
        (7, 2): 3,
        (-7, 2): -3,
        (None, 2): 0,
        (0, 0): None,
        (large_total, 1): large_total,
    }
    check(numbers.whole_mean, cases)


def test_risk_score_sums_signal_weights(check):
    def compute_score(*metrics):
        return scoring.risk_score(
            scoring.risk_signals(*metrics, RiskRule()), RiskRule()
        )

    cases = {
        (True, 2, 10): 0,
        (True, 3, 10): 30,
        (True, 2, 11): 20,
        (False, 3, 11): 100,
    }
    check(compute_score, cases | {(None, None, None): 50})


def test_risk_levels(check):
    levels = [
        "Low Risk",
        *["Moderate Risk"] * 2,
        *["High-Risk"] * 2,
        *["Elevated Risk"] * 2,
    ]
    check(scoring.risk_level, dict(zip([0, 20, 30, 50, 70, 80, 100], levels)))


def test_health_scores(check):
    cases = {
        (0, 0): 100,
        (1, 255): 80,
        (1, 4): 80,
        (1, 3): 60,
        (1, 2): 40,
        (1, 1): 20,
        (1, 0): 20,
    }
    check(scoring.health_score, cases)


def test_lifespan_categories(check):
    cases = {
        **dict.fromkeys([-1, 12], "New Account (1 year or less)"),
        **dict.fromkeys([13, 36], "Emerging Account (1-3 years)"),
        **dict.fromkeys([37, 60], "Established Account (3-5 years)"),
        61: "Legacy Account (5+ years)",
        None: "Active Account",
    }
    check(scoring.lifespan_category, cases)


def test_churn_categories(check):
    cases = {
        **dict.fromkeys([-1, 6], "Early (6 months or less)"),
        **dict.fromkeys([7, 12], "First Year (12 months or less)"),
        **dict.fromkeys([13, 18], "Mid Churn (13-18 months)"),
        **dict.fromkeys([19, 24], "Second Year (19-24 months)"),
        25: "Late Churn (2+ years)",
        None: "Active",
    }
    check(scoring.churn_category, cases)


def test_cohort_buckets(check):
    cases = {
        **dict.fromkeys([-1, 3], "0-3 Months"),
        **dict.fromkeys([4, 6], "3-6 Months"),
        **dict.fromkeys([7, 12], "6-12 Months"),
        **dict.fromkeys([13, 24], "12-24 Months"),
        **dict.fromkeys([25, None], "24+ Months"),
    }
    check(scoring.cohort_bucket, cases)


def test_dim_date_matches_python_reference(cluster_like):
    calendar = Calendar(date(1999, 1, 1), date(2029, 12, 31))
    expected, week = {}, 0
    for day in (calendar.start + timedelta(days=n) for n in range(calendar.day_count)):
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.isoweekday() == 7)
        expected[day] = {
            "date_key": int(f"{day:%Y%m%d}"),
            "date": day,
            "year": day.year,
            "month": day.month,
            "month_name": f"{day:%B}",
            "month_year": f"{day:%B %Y}",
            "month_year_sort": int(f"{day:%Y%m}"),
            "day_name": f"{day:%A}",
            "quarter": (day.month + 2) // 3,
            "week": week,
            "iso_week": day.isocalendar().week,
            "day_of_week": day.isoweekday() % 7 + 1,
        }
    assert index_by_key(dim_date(cluster_like, calendar), "date") == expected


def test_calendar_requires_whole_months():
    assert (Calendar().day_count, Calendar().month_count) == (1096, 36)
    assert month_end(month_index(date(2024, 2, 3))) == date(2024, 2, 29)
    for bounds in ({"start": date(2023, 1, 2)}, {"end": date(2025, 12, 30)}):
        with pytest.raises(ValueError, match="whole months"):
            Calendar(**bounds)
