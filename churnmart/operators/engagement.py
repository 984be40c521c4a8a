"""Engagement metrics: rolling activity, pre-churn activity and approximate feature reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.config import Calendar
from churnmart.functions.dates import (
    bit_mask,
    date_key,
    to_date_column,
    days_between,
    in_calendar_range,
)
from churnmart.functions.numbers import coalesce_zero, safe_divide
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.customer360 import get_early_features, with_first_churn_date
from churnmart.operators.dimensions import FEATURE_COLUMNS
from churnmart.operators.joins import lookup_join, union_all
from churnmart.operators.profiling import SKETCH_PRECISION
from churnmart.operators.usage import (
    aggregate_by_account,
    filter_named_usage,
    map_usage_to_accounts,
    aggregate_measures,
)

# Daily activity is stored as one bitmap per block of days; no window may be longer than a block.
BLOCK_DAYS = 32
ACTIVITY_WINDOWS = (1, 7, 30)

PRE_CHURN_WINDOW_DAYS = 30

DURATION_QUANTILES = {"p50_secs": 0.5, "p90_secs": 0.9, "p99_secs": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def count_rolling_active_accounts(clean: CleanLayer, calendar: Calendar) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active account counts for each calendar day.

    An account's activity is encoded as one 64-bit bitmap per block of days, with the current block
    in the high 32 bits and the previous block in the low 32 bits. Each window is evaluated with a
    shift and a mask, which avoids distinct counts over overlapping windows.
    """
    start = to_date_column(calendar.start)
    lookback_start = F.date_sub(start, max(ACTIVITY_WINDOWS) - 1)
    offset = days_between(start, "usage_date")
    block, bitmap = F.col("block"), F.col("days")
    usage = clean.usage.filter(
        F.col("usage_date").between(lookback_start, to_date_column(calendar.end))
    ).select(
        "subscription_id",
        F.floor(offset / BLOCK_DAYS).alias("block"),
        bit_mask(F.pmod(offset, F.lit(BLOCK_DAYS))).alias("days"),
    )
    bitmap_agg = {"days": F.bit_or}
    blocks = aggregate_by_account(
        usage, bitmap_agg, clean.subscriptions, clean.accounts.select("account_id")
    )
    bitmap_halves = F.stack(
        F.lit(2), block, F.shiftleft(bitmap, BLOCK_DAYS), block + 1, bitmap
    )
    account_bitmaps = aggregate_measures(
        blocks.select("account_id", bitmap_halves.alias("block", "days")), bitmap_agg
    )

    def is_active_within(window_days: int) -> Column:
        first_bit = F.col("position") + (BLOCK_DAYS - window_days + 1)
        return (
            F.call_function("shiftright", bitmap, first_bit).bitwiseAND(
                2**window_days - 1
            )
            != 0
        )

    windows_by_column = {f"active_{days}d": days for days in ACTIVITY_WINDOWS}
    daily_counts = (
        account_bitmaps.withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)))
        )
        .groupBy((block * BLOCK_DAYS + F.col("position")).alias("offset"))
        .agg(
            *(
                F.count_if(is_active_within(days)).alias(name)
                for name, days in windows_by_column.items()
            )
        )
    )
    date_spine = daily_counts.sparkSession.range(
        calendar.day_count, numPartitions=1
    ).toDF("offset")
    return date_spine.join(daily_counts, "offset", "left").select(
        date_key(F.date_add(start, F.col("offset").cast("int"))).alias("date_key"),
        *(coalesce_zero(name).alias(name) for name in windows_by_column),
        safe_divide("active_1d", "active_30d").alias("stickiness"),
    )


def compute_pre_churn_activity(clean: CleanLayer) -> DataFrame:
    """Sum usage and tickets over the 30 days before each churn event and the 30 days before that.

    All inputs are unioned into a timeline with one row per account and day, then aggregated with
    window functions. This avoids joining each event to all of its account's records.
    """
    usage = clean.usage.select(
        "subscription_id", "usage_date", F.col("usage_count").alias("usage")
    )
    events = clean.churn_events.select("churn_event_id", "account_id", "churn_date")
    churned_accounts = events.select("account_id").distinct()
    day = F.col("day")
    timeline_inputs = [
        map_usage_to_accounts(
            usage, {"usage": F.sum}, clean.subscriptions, churned_accounts
        ).select("account_id", F.col("usage_date").alias("day"), "usage", "usage_date"),
        clean.tickets.select(
            "account_id", F.col("submitted_at").alias("day"), F.lit(1).alias("tickets")
        ),
        events.select("account_id", F.col("churn_date").alias("day"), "churn_date"),
    ]
    timeline = (
        union_all(timeline_inputs)
        .groupBy("account_id", F.unix_date(day).alias("day"))
        .agg(
            *(F.sum(name).alias(name) for name in ("usage", "tickets")),
            *(F.max(name).alias(name) for name in ("usage_date", "churn_date")),
        )
    )

    def window_before(offset_days: int) -> Window:
        account_window = Window.partitionBy("account_id").orderBy(day)
        return account_window.rangeBetween(Window.unboundedPreceding, -offset_days - 1)

    def rolling_sum(measure: str, offset_days: int) -> Column:
        # Subtracting cumulative sums takes one step per row, whereas a sliding sum takes thirty.
        bounds = (offset_days, offset_days + PRE_CHURN_WINDOW_DAYS)
        cumsum_end, cumsum_start = (
            coalesce_zero(F.sum(measure).over(window_before(n))) for n in bounds
        )
        return cumsum_end - cumsum_start

    last_use_date = F.max("usage_date").over(window_before(0))
    pre_churn_metrics = timeline.select(
        "account_id",
        "churn_date",
        rolling_sum("usage", 0).alias("usage_last_30d"),
        rolling_sum("usage", PRE_CHURN_WINDOW_DAYS).alias("usage_prior_30d"),
        rolling_sum("tickets", 0).alias("tickets_last_30d"),
        rolling_sum("tickets", PRE_CHURN_WINDOW_DAYS).alias("tickets_prior_30d"),
        days_between(last_use_date, "churn_date").alias("days_since_last_use"),
    ).filter(F.col("churn_date").isNotNull())
    return lookup_join(
        events, pre_churn_metrics, ["account_id", "churn_date"], ["churn_event_id"]
    )


def compute_feature_churn_lift(clean: CleanLayer) -> DataFrame:
    """Compare the churn rate of each feature's early adopters with that of all other accounts."""
    account_count = F.count("*")
    churned_count = F.count("first_churn_date")
    overall_counts = (
        with_first_churn_date(
            clean.accounts.filter(F.col("signup_date").isNotNull()), clean
        )
        .agg(F.struct(account_count.alias("accounts"), churned_count.alias("churned")))
        .scalar()
    )
    non_adopter_rate = safe_divide(
        F.col("everyone.churned") - F.col("churned_adopters"),
        F.col("everyone.accounts") - F.col("adopters"),
    )
    adopter_rate = safe_divide("churned_adopters", "adopters")
    return (
        with_first_churn_date(get_early_features(clean), clean)
        .groupBy("feature_name")
        .agg(account_count.alias("adopters"), churned_count.alias("churned_adopters"))
        .withColumn("everyone", overall_counts)
        .select(
            "feature_name",
            "adopters",
            "churned_adopters",
            adopter_rate.alias("adopter_churn_rate"),
            non_adopter_rate.alias("other_churn_rate"),
            safe_divide(adopter_rate, non_adopter_rate).alias("churn_lift"),
        )
    )


def build_monthly_reach_sketches(clean: CleanLayer, calendar: Calendar) -> DataFrame:
    """Build a HyperLogLog sketch of the accounts that used each feature in each month."""
    usage = (
        filter_named_usage(clean.usage)
        .filter(in_calendar_range("usage_date", calendar))
        .select(
            "subscription_id",
            "feature_name",
            F.trunc("usage_date", "month").alias("month"),
        )
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("account_id"), SKETCH_PRECISION)
    return (
        map_usage_to_accounts(usage, {}, clean.subscriptions)
        .groupBy("feature_name", "month")
        .agg(sketch.alias("accounts_sketch"))
    )


def estimate_feature_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per feature by month, quarter and year by merging the sketches."""
    periods = F.array(
        *(
            F.struct(
                F.lit(grain).alias("period_kind"),
                F.trunc("month", grain).alias("period_start"),
            )
            for grain in ("month", "quarter", "year")
        )
    )
    return (
        sketches.select("feature_name", "accounts_sketch", F.inline(periods))
        .groupBy("feature_name", "period_kind", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("accounts_sketch")).alias(
                "approx_accounts"
            )
        )
    )


def estimate_usage_duration_quantiles(usage: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 usage durations per feature name and beta flag."""
    quantiles = F.percentile_approx(
        "usage_duration_secs", list(DURATION_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        usage.filter(F.col("usage_duration_secs").isNotNull())
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            F.count("*").alias("usage_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(DURATION_QUANTILES)),
        )
    )
