"""Clean layer: standardise labels and filter out records with missing or invalid dates.

Only projections and filters are applied, so there is no shuffle. Orphan records and duplicate
usage rows are retained. Each function also passes through the extra columns listed in `keep`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.functions.numbers import flag
from churnmart.functions.text import label
from churnmart.sources.entities import (
    ACCOUNTS,
    CHURN_EVENTS,
    FEATURE_USAGE,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
    Entity,
)
from churnmart.sources.readers import Source


def _standardise_labels(
    raw: DataFrame, columns: list[str], label_columns: list[str]
) -> DataFrame:
    return raw.select(
        *(
            label(name).alias(name) if name in label_columns else name
            for name in columns
        )
    )


def clean_accounts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep all accounts, renaming tier and churn flag to avoid clashing with subscription columns."""
    columns = [*ACCOUNTS.columns, *keep]
    return _standardise_labels(
        raw, columns, ["industry", "plan_tier"]
    ).withColumnsRenamed(
        {"plan_tier": "account_plan_tier", "churn_flag": "raw_churn_flag"}
    )


def clean_subscriptions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep subscriptions with a valid date range. Only those with a null end date are active."""
    start = F.col("start_date")
    end = F.col("end_date")
    leading_columns = ["subscription_id", "account_id", "plan_tier"]
    columns = leading_columns + [
        name for name in SUBSCRIPTIONS.columns if name not in leading_columns
    ]
    valid_df = raw.filter(start.isNotNull() & (F.coalesce(end, start) >= start))
    return _standardise_labels(
        valid_df, [*columns, *keep], ["plan_tier", "billing_frequency"]
    ).withColumn("is_active_subscription", flag(end.isNull()))


def clean_churn_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep events with a churn date. Churn status comes from these, never from the churn flags."""
    valid_df = raw.filter(F.col("churn_date").isNotNull())
    return _standardise_labels(
        valid_df, [*CHURN_EVENTS.columns, *keep], ["reason_code"]
    )


def clean_feature_usage(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep usage rows with a usage date."""
    valid_df = raw.filter(F.col("usage_date").isNotNull())
    return _standardise_labels(
        valid_df, [*FEATURE_USAGE.columns, *keep], ["feature_name"]
    )


def clean_support_tickets(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep tickets with a submission date, whether open or closed."""
    valid_df = raw.filter(F.col("submitted_at").isNotNull())
    return _standardise_labels(
        valid_df, [*SUPPORT_TICKETS.columns, *keep], ["priority"]
    )


CLEANERS = {
    ACCOUNTS: clean_accounts,
    SUBSCRIPTIONS: clean_subscriptions,
    CHURN_EVENTS: clean_churn_events,
    FEATURE_USAGE: clean_feature_usage,
    SUPPORT_TICKETS: clean_support_tickets,
}


class CleanLayer:
    """Lazy access to the five clean tables that feed all models and reports."""

    def __init__(self, source: Source) -> None:
        self.table = source

    @classmethod
    def from_raw(cls, raw: Source) -> CleanLayer:
        """Create a layer that cleans raw tables as part of the query plan that reads them."""

        def read_clean_table(entity: Entity) -> DataFrame:
            return CLEANERS[entity](raw(entity))

        return cls(read_clean_table)

    def replacing(self, **overrides: DataFrame) -> CleanLayer:
        """Return a new layer with the given tables overridden, e.g. `feature_usage=new_rows`."""
        unknown_entities = overrides.keys() - {entity.name for entity in CLEANERS}
        if unknown_entities:
            raise ValueError(f"no such entities: {sorted(unknown_entities)}")
        return CleanLayer(
            lambda e: overrides[e.name] if e.name in overrides else self.table(e)
        )

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table(ACCOUNTS)

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.table(SUBSCRIPTIONS)

    @cached_property
    def churn_events(self) -> DataFrame:
        return self.table(CHURN_EVENTS)

    @cached_property
    def usage(self) -> DataFrame:
        return self.table(FEATURE_USAGE)

    @cached_property
    def tickets(self) -> DataFrame:
        return self.table(SUPPORT_TICKETS)
