"""Support audit: service metrics by plan, pre-churn tickets and a sample for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.config import DEFAULTS, Calendar, Settings
from churnmart.functions import scoring
from churnmart.functions.dates import days_between, in_calendar_range
from churnmart.functions.numbers import safe_divide
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.customer360 import build_account_lifecycles
from churnmart.operators.joins import lookup_join, salted_lookup_join
from churnmart.operators.ranking import with_running_totals, top_n_per_group
from churnmart.operators.terms import find_active_terms
from churnmart.runtime import checkpoint

LOOKBACK_DAYS = 30
ACCOUNT_BLOCK_KEYS = ["account_id", "block"]


def filter_urgent_tickets(tickets: DataFrame) -> DataFrame:
    """Return the tickets with high or urgent priority."""
    return tickets.filter(scoring.is_high_priority(F.col("priority")))


def compute_support_by_active_plan(clean: CleanLayer, calendar: Calendar) -> DataFrame:
    """Compute ticket counts and exact resolution quantiles by priority and plan at submission.

    Quantiles are derived from a cumulative histogram of resolution hours, which avoids collecting
    or sorting a group's individual tickets.
    """
    tickets = clean.tickets.filter(in_calendar_range("submitted_at", calendar))
    join_keys = ["account_id", "submitted_at"]
    plans = find_active_terms(
        tickets, "submitted_at", clean.subscriptions, calendar, "plan_tier"
    )
    group_cols = ["plan_tier", "priority"]
    hours = F.col("resolution_time_hours")
    count_exprs = {
        "tickets": F.count("*"),
        "escalations": F.count_if("escalation_flag"),
        "resolved_within_24h": F.count_if(scoring.is_resolved_fast(hours)),
    }
    histogram = (
        lookup_join(
            tickets,
            plans.select(*join_keys, "term.plan_tier"),
            join_keys,
            ["ticket_id"],
        )
        .groupBy(*group_cols, hours)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    non_null_count = F.when(hours.isNull(), 0).otherwise(F.col("tickets"))

    def quantile(percent: int) -> Column:
        return F.min(
            F.when(F.col("timed") * 100 >= F.col("timed_total") * percent, hours)
        )

    return (
        with_running_totals(histogram, group_cols, [hours], {"timed": non_null_count})
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            quantile(50).alias("median_hours"),
            quantile(90).alias("p90_hours"),
        )
    )


def _block_index(date_col: str) -> Column:
    return F.floor(F.unix_date(date_col) / LOOKBACK_DAYS)


def assign_ticket_blocks(tickets: DataFrame) -> DataFrame:
    """Return high and urgent priority tickets, binned into blocks of `LOOKBACK_DAYS` days."""
    block = _block_index("submitted_at").alias("block")
    return filter_urgent_tickets(tickets).select(
        "ticket_id", "account_id", "priority", "submitted_at", block
    )


def explode_churn_blocks(events: DataFrame) -> DataFrame:
    """Explode each churn event into the two blocks that its lookback window overlaps."""
    churn_block = _block_index("churn_date")
    block = F.explode(F.array(churn_block - 1, churn_block)).alias("block")
    return events.select(
        "churn_event_id", "account_id", "churn_date", "reason_code", block
    )


def join_tickets_to_churn(
    tickets: DataFrame, events: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each churn event to its account's tickets within the 30-day lookback window.

    The inputs come from `assign_ticket_blocks` and `explode_churn_blocks`. Only skewed blocks are
    salted, with the number of salt buckets scaled to their ticket count.
    """
    days_before = days_between("submitted_at", "churn_date")
    return (
        salted_lookup_join(tickets, events, ACCOUNT_BLOCK_KEYS, ["ticket_id"], "inner")
        .filter(days_before.between(0, LOOKBACK_DAYS))
        .select(
            "churn_event_id",
            "ticket_id",
            "account_id",
            "churn_date",
            "reason_code",
            "priority",
            days_before.alias("days_before"),
            *extra_cols,
        )
    )


def sample_tickets_for_audit(
    clean: CleanLayer,
    settings: Settings = DEFAULTS,
    per_stratum: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Draw a fixed-size uniform sample of high and urgent tickets per churn stage and priority.

    Tickets are ordered by a seeded hash of their ID, so the same seed gives the same sample
    regardless of input partitioning or row order.
    """
    stratum_cols = ["churn_category", "priority"]
    tickets = checkpoint(
        lookup_join(
            filter_urgent_tickets(clean.tickets).select(
                "ticket_id", "account_id", "priority"
            ),
            build_account_lifecycles(clean, settings).select(
                "account_id", "churn_category"
            ),
            ["account_id"],
            spread_by=["ticket_id"],
            how="inner",
        )
    )
    # Safe to broadcast: at most twelve rows (six churn stages by two priorities).
    stratum_sizes = F.broadcast(
        tickets.groupBy(*stratum_cols).agg(F.count("*").alias("stratum_tickets"))
    )
    hash_order = [F.xxhash64(F.lit(seed), "ticket_id"), "ticket_id"]
    sample_size = F.least("stratum_tickets", F.lit(per_stratum))
    return (
        top_n_per_group(tickets, stratum_cols, hash_order, per_stratum, "sample_number")
        .join(stratum_sizes, stratum_cols)
        .select(
            *stratum_cols,
            "sample_number",
            "ticket_id",
            "account_id",
            "stratum_tickets",
            safe_divide("stratum_tickets", sample_size).alias("sample_weight"),
        )
    )
