"""Streaming jobs that consume clean support tickets and churn events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnmart.config import DEFAULTS, RiskRule, Settings
from churnmart.functions.dates import month_key
from churnmart.functions.scoring import is_high_priority
from churnmart.operators import support
from churnmart.operators.cleaning import CleanLayer
from churnmart.operators.facts import aggregate_monthly_support
from churnmart.operators.joins import build_prefilter, filter_by_keys, union_all
from churnmart.plans.layout import FACT_MONTH, with_fact_month
from churnmart.runtime import checkpoint, run_concurrently
from churnmart.sources.entities import ACCOUNTS
from churnmart.sources.store import TableStore
from churnmart.streaming.runner import start_stream

HEALTH_TABLE = "account_health"
ALERTS_TABLE = "support_risk_alerts"
ALERT_PROGRESS_TABLE = "support_risk_progress"
BUCKET = "bucket"
CHURN_TICKETS_TABLE = "tickets_before_churn"
URGENT_TICKETS_TABLE = "tickets_before_churn_tickets"
CHURN_WINDOWS_TABLE = "tickets_before_churn_events"
PERIOD = "period"
BLOCKS_PER_PERIOD = 3


def track_health(
    tickets: DataFrame,
    static_layer: CleanLayer,
    store: TableStore,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a health score in `HEALTH_TABLE` for every account and month with tickets.

    The streaming state holds a few sums per account and month; each batch emits those it updated.
    """
    scores = (
        aggregate_monthly_support(tickets, settings.calendar)
        .withColumnRenamed("month_index", "date_key")
        .withColumn("date_key", month_key(F.col("date_key")))
    )

    def process_batch(batch_df: DataFrame, txn: TableStore) -> None:
        batch_df = checkpoint(batch_df)
        accounts = static_layer.table(ACCOUNTS).transform(
            build_prefilter(batch_df, ["account_id"])
        )
        # Join from `accounts` to avoid the stream's session, where adaptive execution is disabled.
        matched_scores = checkpoint(
            accounts.select("account_id").join(batch_df, "account_id")
        )
        txn.upsert(
            HEALTH_TABLE,
            with_fact_month(matched_scores),
            ["account_id", "date_key"],
            FACT_MONTH,
        )

    return start_stream(
        "track_health", scores, store, process_batch, interval, output_mode="update"
    )


def _select_by_rule(high_priority: int, ticket_volume: int) -> Column:
    return F.when(F.col("rule") == "high_priority", high_priority).otherwise(
        ticket_volume
    )


def _alert_threshold(rule: RiskRule) -> Column:
    return _select_by_rule(rule.min_high_priority_tickets, rule.min_total_tickets)


def _aggregate_alert_progress(partial_progress: DataFrame, rule: RiskRule) -> DataFrame:
    """Aggregate the ticket count and the earliest ticket dates per account and rule.

    More tickets can only move an alert earlier, so only the first N dates are needed, where N is
    the rule's threshold.
    """
    earliest_dates = F.slice(
        F.sort_array(F.flatten(F.collect_list("earliest"))), 1, _alert_threshold(rule)
    )
    return partial_progress.groupBy("account_id", "rule", BUCKET).agg(
        F.sum("tickets").alias("tickets"), earliest_dates.alias("earliest")
    )


def raise_risk_alerts(
    tickets: DataFrame,
    store: TableStore,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
    num_buckets: int = 16,
) -> StreamingQuery:
    """Maintain an alert in `ALERTS_TABLE` for each support risk rule an account has triggered.

    `ALERT_PROGRESS_TABLE` holds one small row per account and rule, regardless of ticket volume.
    Accounts are hashed into `num_buckets` partitions; that number must not change between runs.
    """
    rule = settings.risk
    key_cols = ["account_id", "rule"]
    bucket = (
        F.pmod(F.xxhash64("account_id"), F.lit(num_buckets)).cast("int").alias(BUCKET)
    )
    points = _select_by_rule(rule.high_priority_points, rule.ticket_volume_points)
    matching_rules = F.array_compact(
        F.array(
            F.when(is_high_priority(F.col("priority")), "high_priority"),
            F.lit("ticket_volume"),
        )
    )
    tickets_by_rule = tickets.select(
        "account_id", F.explode(matching_rules).alias("rule"), bucket, "submitted_at"
    )

    def process_batch(batch_df: DataFrame, txn: TableStore) -> None:
        dates = F.array_repeat(
            "submitted_at", F.least(F.count("*"), _alert_threshold(rule)).cast("int")
        )
        daily_counts = batch_df.groupBy(*batch_df.columns).agg(
            F.count("*").alias("tickets"), dates.alias("earliest")
        )
        progress = checkpoint(_aggregate_alert_progress(daily_counts, rule))
        if txn.exists(ALERT_PROGRESS_TABLE):
            existing_progress = filter_by_keys(
                txn.read(ALERT_PROGRESS_TABLE, progress), progress.select(*key_cols)
            )
            progress = checkpoint(
                _aggregate_alert_progress(existing_progress.unionByName(progress), rule)
            )
        alerts = progress.filter(F.col("tickets") >= _alert_threshold(rule)).select(
            *key_cols,
            points.alias("risk_points"),
            F.array_max("earliest").alias("alert_date"),
            "tickets",
            BUCKET,
        )
        run_concurrently(
            store.spark,
            lambda: txn.upsert(ALERTS_TABLE, alerts, key_cols, BUCKET),
            lambda: txn.upsert(ALERT_PROGRESS_TABLE, progress, key_cols, BUCKET),
        )

    return start_stream(
        "raise_risk_alerts", tickets_by_rule, store, process_batch, interval
    )


def link_tickets_to_churn(
    tickets: DataFrame,
    events: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append `support.join_tickets_to_churn` pairs to `CHURN_TICKETS_TABLE` once both sides arrive.

    A stream-stream join would have to fix in advance how finely each account is split. Instead,
    both sides are stored in tables partitioned by period, and each batch splits its skewed
    accounts according to their actual size.
    """
    period = F.floor(F.col("block") / BLOCKS_PER_PERIOD).cast("int")
    streams_by_table = {
        URGENT_TICKETS_TABLE: support.assign_ticket_blocks(tickets),
        CHURN_WINDOWS_TABLE: support.explode_churn_blocks(events),
    }
    combined_stream = union_all(
        df.withColumn(PERIOD, period).select(F.struct("*").alias(table))
        for table, df in streams_by_table.items()
    )

    def process_batch(batch_df: DataFrame, txn: TableStore) -> None:
        batch_df = checkpoint(batch_df)
        new_tickets, new_events = (
            batch_df.dropna(subset=t).select(f"{t}.*") for t in streams_by_table
        )

        def read_join_candidates(table: str, new_df: DataFrame) -> DataFrame:
            return txn.read(table, new_df).transform(
                build_prefilter(new_df, support.ACCOUNT_BLOCK_KEYS)
            )

        # Join new events to all tickets, then new tickets only to events from earlier batches.
        txn.append(URGENT_TICKETS_TABLE, new_tickets, PERIOD)
        join_inputs = [
            (read_join_candidates(URGENT_TICKETS_TABLE, new_events), new_events)
        ]
        if txn.exists(CHURN_WINDOWS_TABLE):
            join_inputs.append(
                (new_tickets, read_join_candidates(CHURN_WINDOWS_TABLE, new_tickets))
            )
        pairs = union_all(
            support.join_tickets_to_churn(t, e.drop(PERIOD), PERIOD)
            for t, e in join_inputs
        )
        run_concurrently(
            store.spark,
            lambda: txn.append(CHURN_WINDOWS_TABLE, new_events, PERIOD),
            lambda: txn.append(CHURN_TICKETS_TABLE, pairs, PERIOD),
        )

    return start_stream(
        "link_tickets_to_churn", combined_stream, store, process_batch, interval
    )
