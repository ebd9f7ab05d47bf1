"""Expected-result SQL (DuckDB dialect) for the staging queries, used to test them.

Each constant computes the same result as the staging function of the same name, over
views named after the raw tables (every column text).  The strict typing rules are written
once per column kind and composed into per-table selects.
"""

from __future__ import annotations

from churnlens.schemas import RAW_COLUMNS, kind_of

_NUMBER = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"


def _text(c: str) -> str:
    return f"nullif(trim({c}, ' '), '')"


def _flag(c: str) -> str:
    v = f"lower(trim({c}, ' '))"
    return (f"CASE WHEN {v} IN ('1','true','yes','y') THEN true "
            f"WHEN {v} IN ('0','false','no','n') THEN false END")


def _int(c: str, t: str) -> str:
    v = f"trim({c}, ' ')"
    return f"CASE WHEN regexp_full_match({v}, {_NUMBER}) THEN TRY_CAST(round(TRY_CAST(regexp_replace({v}, '([.][0-9])[0-9]+$', '\\1') AS DECIMAL(38,1)), 0) AS {t}) END"


def _dec(c: str, t: str) -> str:
    v = f"trim({c}, ' ')"
    return f"CASE WHEN regexp_full_match({v}, {_NUMBER}) THEN TRY_CAST({v} AS {t}) END"


def _date(c: str, iso_only: bool) -> str:
    v = f"trim({c}, ' ')"
    out = f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_STRPTIME({v}, '%Y-%m-%d')::DATE "
    if not iso_only:
        out += f"WHEN regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN TRY_STRPTIME({v}, '%m/%d/%Y')::DATE "
    return out + "END"


_TIMESTAMP_SHAPES = {
    "submitted_at": [("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")],
    "closed_at": [
        ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
        ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M"),
        ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}", "%m/%d/%Y %H:%M"),
        ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
    ],
}


def _timestamp(c: str) -> str:
    v = f"trim({c}, ' ')"
    branches = " ".join(
        f"WHEN regexp_full_match({v}, '{pattern}') THEN TRY_STRPTIME({v}, '{fmt}')"
        for pattern, fmt in _TIMESTAMP_SHAPES[c]
    )
    return f"CASE {branches} END"


def _typed_column(table: str, c: str) -> str:
    kind = kind_of(table, c)
    if kind == "text":
        return _text(c)
    if kind == "flag":
        return _flag(c)
    if kind == "int":
        return _int(c, "INTEGER")
    if kind == "score":
        return _int(c, "TINYINT")
    if kind == "money":
        return _dec(c, "DECIMAL(12,2)")
    if kind == "hours":
        return _dec(c, "DECIMAL(10,2)")
    if kind == "date":
        return _date(c, iso_only=(table, c) == ("accounts", "signup_date"))
    return _timestamp(c)


def _typed_select(table: str) -> str:
    cols = ",\n  ".join(f"{_typed_column(table, c)} AS {c}" for c in RAW_COLUMNS[table])
    return f"SELECT\n  {cols}\nFROM {table}"


TYPED_ACCOUNTS_SQL = _typed_select("accounts")
TYPED_SUBSCRIPTIONS_SQL = _typed_select("subscriptions")
TYPED_FEATURE_USAGE_SQL = _typed_select("feature_usage")
TYPED_SUPPORT_TICKETS_SQL = _typed_select("support_tickets")
TYPED_CHURN_EVENTS_SQL = _typed_select("churn_events")

USAGE_SUMMARY_SQL = f"""
WITH u AS ({TYPED_FEATURE_USAGE_SQL})
SELECT subscription_id,
  count(*) AS usage_event_count,
  count(DISTINCT feature_name) AS unique_features_used,
  CAST(sum(usage_count) AS BIGINT) AS total_feature_usage,
  CAST(sum(usage_duration_secs) AS BIGINT) AS total_usage_duration_secs,
  CAST(sum(error_count) AS BIGINT) AS total_error_count,
  avg(usage_count) AS avg_usage_count,
  avg(usage_duration_secs) AS avg_usage_duration_secs,
  max(CAST(is_beta_feature AS INTEGER)) AS used_beta_feature
FROM u GROUP BY subscription_id
"""

SUPPORT_SUMMARY_SQL = f"""
WITH t AS ({TYPED_SUPPORT_TICKETS_SQL})
SELECT account_id,
  count(*) AS ticket_count,
  count(*) FILTER (WHERE escalation_flag) AS escalation_count,
  avg(CAST(resolution_time_hours AS DOUBLE)) AS avg_resolution_time_hours,
  avg(first_response_time_minutes) AS avg_first_response_time_minutes,
  avg(satisfaction_score) AS avg_satisfaction_score
FROM t GROUP BY account_id
"""

CHURN_SUMMARY_SQL = f"""
WITH c AS ({TYPED_CHURN_EVENTS_SQL})
SELECT account_id,
  count(*) AS churn_event_count,
  max(churn_date) AS latest_churn_date,
  CAST(sum(refund_amount_usd) AS DECIMAL(22,2)) AS total_refund_amount_usd,
  max(CAST(preceding_upgrade_flag AS INTEGER)) AS any_preceding_upgrade,
  max(CAST(preceding_downgrade_flag AS INTEGER)) AS any_preceding_downgrade,
  max(CAST(is_reactivation AS INTEGER)) AS any_reactivation
FROM c GROUP BY account_id
"""

ACCOUNT_SUBSCRIPTION_BASE_SQL = f"""
WITH a AS ({TYPED_ACCOUNTS_SQL}), s AS ({TYPED_SUBSCRIPTIONS_SQL})
SELECT a.account_id, a.account_name, a.industry, a.country, a.signup_date, a.referral_source,
  a.plan_tier AS initial_plan_tier, a.seats AS account_seats, a.is_trial AS account_is_trial,
  a.churn_flag AS account_churn_flag, s.subscription_id, s.start_date, s.end_date,
  s.plan_tier AS subscription_plan_tier, s.seats AS subscription_seats, s.mrr_amount, s.arr_amount,
  s.is_trial AS subscription_is_trial, s.upgrade_flag, s.downgrade_flag,
  s.churn_flag AS subscription_churn_flag, s.billing_frequency, s.auto_renew_flag
FROM a LEFT JOIN s ON a.account_id = s.account_id
"""

ANALYTICAL_CUSTOMER_BASE_SQL = f"""
WITH base AS ({ACCOUNT_SUBSCRIPTION_BASE_SQL}),
  us AS ({USAGE_SUMMARY_SQL}), ss AS ({SUPPORT_SUMMARY_SQL}), cs AS ({CHURN_SUMMARY_SQL})
SELECT base.*,
  us.usage_event_count, us.unique_features_used, us.total_feature_usage, us.total_usage_duration_secs,
  us.total_error_count, us.avg_usage_count, us.avg_usage_duration_secs, us.used_beta_feature,
  ss.ticket_count, ss.escalation_count, ss.avg_resolution_time_hours, ss.avg_first_response_time_minutes,
  ss.avg_satisfaction_score,
  cs.churn_event_count, cs.latest_churn_date, cs.total_refund_amount_usd, cs.any_preceding_upgrade,
  cs.any_preceding_downgrade, cs.any_reactivation
FROM base
LEFT JOIN us ON base.subscription_id = us.subscription_id
LEFT JOIN ss ON base.account_id = ss.account_id
LEFT JOIN cs ON base.account_id = cs.account_id
"""

_KEYS = {"accounts": "account_id", "subscriptions": "subscription_id", "feature_usage": "usage_id",
         "support_tickets": "ticket_id", "churn_events": "churn_event_id"}

KEY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS row_count,
  count(*) FILTER (WHERE {_text(k)} IS NULL) AS null_keys,
  count(DISTINCT {_text(k)}) AS distinct_keys,
  count(*) - count(*) FILTER (WHERE {_text(k)} IS NULL) - count(DISTINCT {_text(k)}) AS surplus_keys,
  (count(*) FILTER (WHERE {_text(k)} IS NULL) = 0
   AND count(*) - count(DISTINCT {_text(k)}) - count(*) FILTER (WHERE {_text(k)} IS NULL) = 0) AS grain_ok
FROM {t}""" for t, k in _KEYS.items()
)

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {_text(k)} AS key_value, count(*) AS duplicate_count
FROM {t} WHERE {_text(k)} IS NOT NULL GROUP BY {_text(k)} HAVING count(*) > 1""" for t, k in _KEYS.items()
)

_RELATIONS = [("subscriptions", "account_id", "accounts"), ("feature_usage", "subscription_id", "subscriptions"),
              ("support_tickets", "account_id", "accounts"), ("churn_events", "account_id", "accounts")]

ORPHAN_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{fk}' AS foreign_key, '{parent}' AS parent_table,
  count(*) AS child_rows,
  count(*) FILTER (WHERE {_text('c.' + fk)} IS NULL OR {_text('c.' + fk)} NOT IN
    (SELECT {_text(_KEYS[parent])} FROM {parent} WHERE {_text(_KEYS[parent])} IS NOT NULL)) AS orphan_rows
FROM {child} c""" for child, fk, parent in _RELATIONS
)

RAW_TABLE_CENSUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{layer}' AS layer, count(*) AS row_count, {len(RAW_COLUMNS[t])} AS column_count FROM {t}"
    for t in RAW_COLUMNS for layer in ("raw", "typed")
)

DUPLICATE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows
FROM {t}""" for t in RAW_COLUMNS
)

STAGING_EXPECTED_SQL = {
    "typed_accounts": TYPED_ACCOUNTS_SQL,
    "typed_subscriptions": TYPED_SUBSCRIPTIONS_SQL,
    "typed_feature_usage": TYPED_FEATURE_USAGE_SQL,
    "typed_support_tickets": TYPED_SUPPORT_TICKETS_SQL,
    "typed_churn_events": TYPED_CHURN_EVENTS_SQL,
    "usage_summary": USAGE_SUMMARY_SQL,
    "support_summary": SUPPORT_SUMMARY_SQL,
    "churn_summary": CHURN_SUMMARY_SQL,
    "account_subscription_base": ACCOUNT_SUBSCRIPTION_BASE_SQL,
    "analytical_customer_base": ANALYTICAL_CUSTOMER_BASE_SQL,
    "key_profile": KEY_PROFILE_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "orphan_counts": ORPHAN_COUNTS_SQL,
    "raw_table_census": RAW_TABLE_CENSUS_SQL,
    "duplicate_row_counts": DUPLICATE_ROW_COUNTS_SQL,
}
