"""A subscription warehouse on Spark: loading, star schema, Customer 360 and churn analytics."""

from churnmart.config import Calendar, RiskRule, Settings
from churnmart.operators.cleaning import CleanLayer
from churnmart.runtime import build_session
from churnmart.sources.store import TableStore

__all__ = [
    "Calendar",
    "CleanLayer",
    "RiskRule",
    "Settings",
    "TableStore",
    "build_session",
]
