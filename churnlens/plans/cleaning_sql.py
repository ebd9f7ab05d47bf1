"""Expected-result SQL (DuckDB dialect) for the lenient cleaning and the rollups built on it.

Each constant computes the same result as the query of the same name, over views named
after the raw tables (every column text).  The lenient rules are written once per column
kind and composed into per-table selects.
"""

from __future__ import annotations

from churnlens.functions.parse import NULL_TOKENS, WHITESPACE
from churnlens.schemas import RAW_COLUMNS, kind_of

_NUMBER = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_TOKENS = "(" + ", ".join(f"'{t}'" for t in NULL_TOKENS) + ")"
_WS = "chr(" + ") || chr(".join(str(ord(c)) for c in WHITESPACE) + ")"


def _let(value: str, body: str) -> str:
    """``body`` with ``v`` bound to ``value``, so that a long expression is stated and run once."""
    return f"list_transform([{value}], lambda v: {body})[1]"


def _strip(c: str) -> str:
    return f"trim({c}, {_WS})"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {_strip(c)} = '' OR {c} IN {_TOKENS})"


def _stripped(c: str) -> str:
    return _let(_strip(c), f"CASE WHEN v <> '' AND v NOT IN {_TOKENS} THEN v END")


def _normalized(c: str) -> str:
    return _let(_stripped(c), "CASE WHEN suffix(v, '.0') THEN left(v, length(v) - 2) ELSE v END")


def _text(c: str) -> str:
    return f"(CASE WHEN NOT {_missing(c)} THEN {c} END)"


def _flag(c: str) -> str:
    return _let(f"lower({_normalized(c)})", "CASE WHEN v IN ('1','true','yes','y') THEN true WHEN v IN ('0','false','no','n') THEN false END")


def _int(c: str, t: str) -> str:
    return _let(_stripped(c), f"CASE WHEN regexp_full_match(v, {_NUMBER}) THEN TRY_CAST(round(TRY_CAST(regexp_replace(v, '([.][0-9])[0-9]+$', '\\1') AS DECIMAL(38,1)), 0) AS {t}) END")


def _dec(c: str, t: str) -> str:
    return _let(_stripped(c), f"CASE WHEN regexp_full_match(v, {_NUMBER}) THEN TRY_CAST(v AS {t}) END")


def _timestamp(c: str) -> str:
    serial = "TRY_CAST(v AS DECIMAL(20,10))"
    hm = "(:[0-9]{2})?"
    return _let(
        f"regexp_replace({_normalized(c)}, '\\s+', ' ', 'g')",
        "CASE "
        f"WHEN regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_STRPTIME(v, '%Y-%m-%d') "
        f"WHEN regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}{hm}') "
        f"THEN coalesce(TRY_STRPTIME(v, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(v, '%Y-%m-%d %H:%M')) "
        f"WHEN regexp_full_match(v, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN TRY_STRPTIME(v, '%Y/%m/%d') "
        f"WHEN regexp_full_match(v, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN TRY_STRPTIME(v, '%m/%d/%Y') "
        f"WHEN regexp_full_match(v, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}{hm}') "
        f"THEN coalesce(TRY_STRPTIME(v, '%m/%d/%Y %H:%M:%S'), TRY_STRPTIME(v, '%m/%d/%Y %H:%M')) "
        f"WHEN regexp_full_match(v, '[0-9]{{8}}') THEN TRY_STRPTIME(v, '%Y%m%d') "
        f"WHEN regexp_full_match(v, '[0-9]{{10}}') THEN make_timestamp(CAST(v AS BIGINT) * 1000000) "
        f"WHEN regexp_full_match(v, '[0-9]{{13}}') THEN make_timestamp(CAST(v AS BIGINT) * 1000) "
        f"WHEN regexp_full_match(v, {_NUMBER}) AND {serial} BETWEEN 20000 AND 60000 "
        f"THEN TIMESTAMP '1899-12-30 00:00:00' + to_microseconds(CAST(round({serial} * 86400000000, 0) AS BIGINT)) "
        "END",
    )


def _clean_column(table: str, c: str) -> str:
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
        return f"CAST({_timestamp(c)} AS DATE)"
    return _timestamp(c)


def _clean_select(table: str) -> str:
    cols = ",\n  ".join(f"{_clean_column(table, c)} AS {c}" for c in RAW_COLUMNS[table])
    extra = ""
    if table == "support_tickets":
        extra = (",\n  nullif(" + _clean_column(table, "satisfaction_score")
                 + ", CAST(0 AS TINYINT)) AS satisfaction_score_analytical")
    return f"SELECT\n  {cols}{extra}\nFROM {table}"


CLEAN_ACCOUNTS_SQL = _clean_select("accounts")
CLEAN_SUBSCRIPTIONS_SQL = _clean_select("subscriptions")
CLEAN_FEATURE_USAGE_SQL = _clean_select("feature_usage")
CLEAN_SUPPORT_TICKETS_SQL = _clean_select("support_tickets")
CLEAN_CHURN_EVENTS_SQL = _clean_select("churn_events")

_CLEAN_CTES = (
    f"ca AS ({CLEAN_ACCOUNTS_SQL}), cs AS ({CLEAN_SUBSCRIPTIONS_SQL}), cu AS ({CLEAN_FEATURE_USAGE_SQL}), "
    f"ct AS ({CLEAN_SUPPORT_TICKETS_SQL}), cc AS ({CLEAN_CHURN_EVENTS_SQL})"
)


def _num(flag: str) -> str:
    return f"(CASE WHEN {flag} THEN 1.0 ELSE 0.0 END)"


SUBSCRIPTION_ROLLUP_BODY = f"""
SELECT account_id,
  count(*) AS subscription_count,
  sum({_num('is_trial')}) AS trial_subscription_count,
  sum({_num('churn_flag')}) AS churn_subscription_count,
  CAST(coalesce(sum(seats), 0) AS BIGINT) AS total_seats,
  avg(seats) AS avg_subscription_seats,
  CAST(coalesce(sum(mrr_amount), 0) AS DECIMAL(22,2)) AS total_mrr,
  CAST(coalesce(sum(arr_amount), 0) AS DECIMAL(22,2)) AS total_arr,
  avg(CAST(mrr_amount AS DOUBLE)) AS avg_mrr,
  avg(CAST(arr_amount AS DOUBLE)) AS avg_arr,
  avg({_num('is_trial')}) AS trial_rate,
  avg({_num('churn_flag')}) AS churn_rate,
  avg({_num('auto_renew_flag')}) AS auto_renew_rate
FROM cs WHERE account_id IS NOT NULL GROUP BY account_id
"""

ACCOUNT_USAGE_ROLLUP_BODY = f"""
SELECT s.account_id,
  count(*) AS usage_event_count,
  CAST(coalesce(sum(u.usage_count), 0) AS BIGINT) AS total_usage_count,
  CAST(coalesce(sum(u.usage_duration_secs), 0) AS BIGINT) AS total_usage_duration_secs,
  CAST(coalesce(sum(u.error_count), 0) AS BIGINT) AS total_error_count,
  count(DISTINCT u.feature_name) AS unique_features_used,
  avg({_num('u.is_beta_feature')}) AS beta_feature_usage_rate,
  avg(u.usage_count) AS avg_usage_count,
  avg(u.usage_duration_secs) AS avg_usage_duration_secs,
  avg(u.error_count) AS avg_error_count
FROM cu u JOIN cs s ON u.subscription_id = s.subscription_id
WHERE s.account_id IS NOT NULL GROUP BY s.account_id
"""

SUBSCRIPTION_USAGE_ROLLUP_BODY = f"""
SELECT subscription_id,
  count(*) AS usage_event_count,
  CAST(coalesce(sum(usage_count), 0) AS BIGINT) AS total_usage_count,
  CAST(coalesce(sum(usage_duration_secs), 0) AS BIGINT) AS total_usage_duration_secs,
  CAST(coalesce(sum(error_count), 0) AS BIGINT) AS total_error_count,
  count(DISTINCT feature_name) AS unique_features_used,
  avg({_num('is_beta_feature')}) AS beta_feature_usage_rate,
  avg(usage_count) AS avg_usage_count,
  avg(usage_duration_secs) AS avg_usage_duration_secs,
  avg(error_count) AS avg_error_count
FROM cu WHERE subscription_id IS NOT NULL GROUP BY subscription_id
"""

SUPPORT_ROLLUP_BODY = f"""
SELECT account_id,
  count(*) AS ticket_count,
  sum({_num('escalation_flag')}) AS escalated_ticket_count,
  avg(CAST(resolution_time_hours AS DOUBLE)) AS avg_resolution_time_hours,
  avg(first_response_time_minutes) AS avg_first_response_time_minutes,
  avg(satisfaction_score_analytical) AS avg_satisfaction_score
FROM ct WHERE account_id IS NOT NULL GROUP BY account_id
"""

CHURN_ROLLUP_BODY = f"""
SELECT account_id,
  count(*) AS churn_event_count,
  CAST(coalesce(sum(refund_amount_usd), 0) AS DECIMAL(22,2)) AS total_refund_amount_usd,
  sum({_num('is_reactivation')}) AS reactivation_related_churn_count,
  sum({_num('preceding_upgrade_flag')}) AS preceding_upgrade_churn_count,
  sum({_num('preceding_downgrade_flag')}) AS preceding_downgrade_churn_count
FROM cc WHERE account_id IS NOT NULL GROUP BY account_id
"""

SUBSCRIPTION_ROLLUP_SQL = f"WITH {_CLEAN_CTES} {SUBSCRIPTION_ROLLUP_BODY}"
ACCOUNT_USAGE_ROLLUP_SQL = f"WITH {_CLEAN_CTES} {ACCOUNT_USAGE_ROLLUP_BODY}"
SUBSCRIPTION_USAGE_ROLLUP_SQL = f"WITH {_CLEAN_CTES} {SUBSCRIPTION_USAGE_ROLLUP_BODY}"
SUPPORT_ROLLUP_SQL = f"WITH {_CLEAN_CTES} {SUPPORT_ROLLUP_BODY}"
CHURN_ROLLUP_SQL = f"WITH {_CLEAN_CTES} {CHURN_ROLLUP_BODY}"

_ACCOUNT_TABLE_NUMERIC = (
    "subscription_count", "trial_subscription_count", "churn_subscription_count", "total_seats",
    "avg_subscription_seats", "total_mrr", "total_arr", "avg_mrr", "avg_arr", "trial_rate", "churn_rate",
    "auto_renew_rate", "usage_event_count", "total_usage_count", "total_usage_duration_secs",
    "total_error_count", "unique_features_used", "beta_feature_usage_rate", "avg_usage_count",
    "avg_usage_duration_secs", "avg_error_count", "ticket_count", "escalated_ticket_count",
    "avg_resolution_time_hours", "avg_first_response_time_minutes", "avg_satisfaction_score",
    "churn_event_count", "total_refund_amount_usd", "reactivation_related_churn_count",
    "preceding_upgrade_churn_count", "preceding_downgrade_churn_count",
)

ACCOUNT_TABLE_SQL = f"""
WITH {_CLEAN_CTES},
  sr AS ({SUBSCRIPTION_ROLLUP_BODY}), ur AS ({ACCOUNT_USAGE_ROLLUP_BODY}),
  tr AS ({SUPPORT_ROLLUP_BODY}), hr AS ({CHURN_ROLLUP_BODY})
SELECT ca.account_id, ca.account_name, ca.industry, ca.country, ca.signup_date, ca.referral_source,
  ca.plan_tier, coalesce(ca.seats, 0) AS seats, ca.is_trial, ca.churn_flag,
  {_num('ca.churn_flag')} AS churn_flag_num, {_num('ca.is_trial')} AS is_trial_num,
  {", ".join(f"coalesce({c}, 0) AS {c}" for c in _ACCOUNT_TABLE_NUMERIC)}
FROM ca
LEFT JOIN sr USING (account_id) LEFT JOIN ur USING (account_id)
LEFT JOIN tr USING (account_id) LEFT JOIN hr USING (account_id)
"""

REVENUE_KPIS_SQL = f"""
WITH {_CLEAN_CTES}
SELECT count(*) AS subscription_count,
  CAST(sum(mrr_amount) AS DECIMAL(22,2)) AS total_mrr, avg(CAST(mrr_amount AS DOUBLE)) AS mean_mrr,
  median(CAST(mrr_amount AS DOUBLE)) AS median_mrr,
  CAST(sum(arr_amount) AS DECIMAL(22,2)) AS total_arr, avg(CAST(arr_amount AS DOUBLE)) AS mean_arr,
  median(CAST(arr_amount AS DOUBLE)) AS median_arr,
  count(*) FILTER (WHERE mrr_amount = 0 OR arr_amount = 0) AS zero_revenue_count
FROM cs
"""

USAGE_KPIS_SQL = f"""
WITH {_CLEAN_CTES}
SELECT count(*) AS usage_rows, count(DISTINCT usage_id) AS distinct_usage_ids,
  count(DISTINCT subscription_id) AS distinct_subscriptions, count(DISTINCT feature_name) AS distinct_features,
  CAST(sum(usage_count) AS BIGINT) AS total_usage_count, avg(usage_count) AS mean_usage_count,
  CAST(sum(usage_duration_secs) AS BIGINT) AS total_duration_secs, avg(usage_duration_secs) AS mean_duration_secs,
  CAST(sum(error_count) AS BIGINT) AS total_errors, avg(error_count) AS mean_errors
FROM cu
"""

CHURN_COMPARISON_SQL = f"""
WITH acct AS ({ACCOUNT_TABLE_SQL})
SELECT churn_flag_num, count(*) AS account_count,
  {", ".join(f"avg(CAST({m} AS DOUBLE)) AS mean_{m}" for m in (
      "subscription_count", "total_mrr", "total_arr", "total_seats", "total_usage_count",
      "usage_event_count", "unique_features_used", "total_error_count", "ticket_count",
      "escalated_ticket_count", "avg_resolution_time_hours", "avg_first_response_time_minutes",
      "avg_satisfaction_score", "reactivation_related_churn_count", "preceding_upgrade_churn_count",
      "preceding_downgrade_churn_count"))}
FROM acct GROUP BY churn_flag_num
"""

CLEANING_EXPECTED_SQL = {
    "clean_accounts": CLEAN_ACCOUNTS_SQL,
    "clean_subscriptions": CLEAN_SUBSCRIPTIONS_SQL,
    "clean_feature_usage": CLEAN_FEATURE_USAGE_SQL,
    "clean_support_tickets": CLEAN_SUPPORT_TICKETS_SQL,
    "clean_churn_events": CLEAN_CHURN_EVENTS_SQL,
    "subscription_rollup": SUBSCRIPTION_ROLLUP_SQL,
    "account_usage_rollup": ACCOUNT_USAGE_ROLLUP_SQL,
    "subscription_usage_rollup": SUBSCRIPTION_USAGE_ROLLUP_SQL,
    "support_rollup": SUPPORT_ROLLUP_SQL,
    "churn_rollup": CHURN_ROLLUP_SQL,
    "account_table": ACCOUNT_TABLE_SQL,
    "revenue_kpis": REVENUE_KPIS_SQL,
    "usage_kpis": USAGE_KPIS_SQL,
    "churn_comparison": CHURN_COMPARISON_SQL,
}
