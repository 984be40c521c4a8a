"""Schema definitions for the five entities: columns, types, lengths and keys.

Readers, load logic and data quality checks are all generated from these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from churnmart.functions.text import NO_FEEDBACK

LOAD_TIME = "created_at"


@dataclass(frozen=True)
class Field:
    """A column definition for a raw table.

    max_length: reject rows whose value exceeds this length.
    cut_to: truncate values to this length instead of rejecting the row.
    default: replacement for null strings.
    strict: reject rows whose value cannot be parsed instead of casting it to null.
    """

    name: str
    data_type: str
    max_length: int | None = None
    cut_to: int | None = None
    default: str | None = None
    strict: bool = False

    @property
    def is_text(self) -> bool:
        return self.data_type == "string"


@dataclass(frozen=True)
class Entity:
    """An entity schema. The first field is its ID; `parent_id` names a non-nullable foreign key."""

    name: str
    fields: tuple[Field, ...]
    parent_id: str | None = None
    id_is_unique: bool = True

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def clean_table(self) -> str:
        return f"clean_{self.name}"

    @property
    def quarantine_table(self) -> str:
        return f"quarantine_{self.name}"

    @property
    def staging_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.columns)

    @property
    def raw_schema(self) -> str:
        columns_ddl = ", ".join(
            f"{field.name} {field.data_type}" for field in self.fields
        )
        return f"{columns_ddl}, {LOAD_TIME} timestamp_ntz"


def _text_field(name: str, max_length: int) -> Field:
    return Field(name, "string", max_length=max_length)


def _id(name: str) -> Field:
    return _text_field(name, 30)


def _amount_field(name: str) -> Field:
    return Field(name, "decimal(10,2)")


def _boolean_field(name: str) -> Field:
    return Field(name, "boolean", strict=True)


ACCOUNTS = Entity(
    "accounts",
    (
        _id("account_id"),
        _text_field("account_name", 100),
        _text_field("industry", 100),
        Field("country", "string", cut_to=2),
        Field("signup_date", "date"),
        _text_field("referral_source", 100),
        _text_field("plan_tier", 50),
        Field("seats", "int"),
        _boolean_field("is_trial"),
        _boolean_field("churn_flag"),
    ),
)

SUBSCRIPTIONS = Entity(
    "subscriptions",
    (
        _id("subscription_id"),
        _id("account_id"),
        Field("start_date", "date"),
        Field("end_date", "date"),
        _text_field("plan_tier", 50),
        Field("seats", "int"),
        _amount_field("mrr_amount"),
        _amount_field("arr_amount"),
        _boolean_field("is_trial"),
        _boolean_field("upgrade_flag"),
        _boolean_field("downgrade_flag"),
        _boolean_field("churn_flag"),
        _text_field("billing_frequency", 25),
        _boolean_field("auto_renew_flag"),
    ),
    parent_id="account_id",
)

CHURN_EVENTS = Entity(
    "churn_events",
    (
        _id("churn_event_id"),
        _id("account_id"),
        Field("churn_date", "date"),
        _text_field("reason_code", 50),
        _amount_field("refund_amount_usd"),
        _boolean_field("preceding_upgrade_flag"),
        _boolean_field("preceding_downgrade_flag"),
        _boolean_field("is_reactivation"),
        Field("feedback_text", "string", max_length=1000, default=NO_FEEDBACK),
    ),
    parent_id="account_id",
)

FEATURE_USAGE = Entity(
    "feature_usage",
    (
        _id("usage_id"),
        _id("subscription_id"),
        Field("usage_date", "date"),
        _text_field("feature_name", 100),
        Field("usage_count", "int"),
        Field("usage_duration_secs", "int"),
        Field("error_count", "smallint"),
        _boolean_field("is_beta_feature"),
    ),
    parent_id="subscription_id",
    id_is_unique=False,
)

SUPPORT_TICKETS = Entity(
    "support_tickets",
    (
        _id("ticket_id"),
        _id("account_id"),
        Field("submitted_at", "date"),
        Field("closed_at", "timestamp_ntz"),
        Field("resolution_time_hours", "int", strict=True),
        _text_field("priority", 20),
        Field("first_response_time_minutes", "int", strict=True),
        Field("satisfaction_score", "smallint", strict=True),
        _boolean_field("escalation_flag"),
    ),
    parent_id="account_id",
)

ENTITIES = (ACCOUNTS, SUBSCRIPTIONS, CHURN_EVENTS, FEATURE_USAGE, SUPPORT_TICKETS)
