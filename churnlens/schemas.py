"""Column layouts of the five source tables and of their typed forms."""

from __future__ import annotations

from pyspark.sql import types as T

TABLES = ("accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events")

# Raw export columns, in export order.  Every raw column is text.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "accounts": (
        "account_id", "account_name", "industry", "country", "signup_date",
        "referral_source", "plan_tier", "seats", "is_trial", "churn_flag",
    ),
    "subscriptions": (
        "subscription_id", "account_id", "start_date", "end_date", "plan_tier", "seats",
        "mrr_amount", "arr_amount", "is_trial", "upgrade_flag", "downgrade_flag",
        "churn_flag", "billing_frequency", "auto_renew_flag",
    ),
    "feature_usage": (
        "usage_id", "subscription_id", "usage_date", "feature_name", "usage_count",
        "usage_duration_secs", "error_count", "is_beta_feature",
    ),
    "support_tickets": (
        "ticket_id", "account_id", "submitted_at", "closed_at", "resolution_time_hours",
        "priority", "first_response_time_minutes", "satisfaction_score", "escalation_flag",
    ),
    "churn_events": (
        "churn_event_id", "account_id", "churn_date", "reason_code", "refund_amount_usd",
        "preceding_upgrade_flag", "preceding_downgrade_flag", "is_reactivation",
        "feedback_text",
    ),
}

# Primary key of each table.  The sources promise no uniqueness, so audits check it.
PRIMARY_KEYS = {
    "accounts": "account_id",
    "subscriptions": "subscription_id",
    "feature_usage": "usage_id",
    "support_tickets": "ticket_id",
    "churn_events": "churn_event_id",
}

# Foreign keys as (child table, column, parent table).
FOREIGN_KEYS = (
    ("subscriptions", "account_id", "accounts"),
    ("feature_usage", "subscription_id", "subscriptions"),
    ("support_tickets", "account_id", "accounts"),
    ("churn_events", "account_id", "accounts"),
)

# Target type of every non-text column, shared by strict typing and lenient cleaning.
COLUMN_KINDS: dict[str, dict[str, str]] = {
    "accounts": {"signup_date": "date", "seats": "int", "is_trial": "flag", "churn_flag": "flag"},
    "subscriptions": {
        "start_date": "date", "end_date": "date", "seats": "int",
        "mrr_amount": "money", "arr_amount": "money",
        "is_trial": "flag", "upgrade_flag": "flag", "downgrade_flag": "flag",
        "churn_flag": "flag", "auto_renew_flag": "flag",
    },
    "feature_usage": {
        "usage_date": "date", "usage_count": "int", "usage_duration_secs": "int",
        "error_count": "int", "is_beta_feature": "flag",
    },
    "support_tickets": {
        "submitted_at": "timestamp", "closed_at": "timestamp", "resolution_time_hours": "hours",
        "first_response_time_minutes": "int", "satisfaction_score": "score",
        "escalation_flag": "flag",
    },
    "churn_events": {
        "churn_date": "date", "refund_amount_usd": "money", "preceding_upgrade_flag": "flag",
        "preceding_downgrade_flag": "flag", "is_reactivation": "flag",
    },
}

SPARK_TYPES = {
    "text": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
    "int": T.IntegerType(),
    "money": T.DecimalType(12, 2),
    "hours": T.DecimalType(10, 2),
    "score": T.ByteType(),
    "flag": T.BooleanType(),
}


def raw_schema(table: str) -> T.StructType:
    """All-text schema of a raw export, used so readers never infer or detect nulls."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def kind_of(table: str, column: str) -> str:
    return COLUMN_KINDS[table].get(column, "text")
