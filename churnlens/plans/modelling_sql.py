"""Expected-result SQL (DuckDB dialect) for the feature tables and their checks.

Each constant computes the same result as the query of the same name, over views named
after the raw tables (every column text).  ``a / b`` below is null when ``b`` is 0 or null.
"""

from __future__ import annotations

from churnlens.operators.features import (
    ACCOUNT_FEATURES, ACCOUNT_RATE_FEATURES, SUBSCRIPTION_FEATURES, SUBSCRIPTION_RATE_FEATURES,
)
from churnlens.operators.stats import CHI_SQUARE_FLAGS
from churnlens.plans.cleaning_sql import (
    ACCOUNT_TABLE_SQL, CHURN_ROLLUP_BODY, SUBSCRIPTION_USAGE_ROLLUP_BODY, SUPPORT_ROLLUP_BODY, _CLEAN_CTES,
)


def _div(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) <> 0 THEN CAST({a} AS DOUBLE) / ({b}) END)"


def _z(x: str) -> str:
    return f"coalesce({x}, 0.0)"


_A = {
    "usage_count_per_subscription": _div("total_usage_count", "subscription_count"),
    "usage_events_per_subscription": _div("usage_event_count", "subscription_count"),
    "usage_duration_per_subscription": _div("total_usage_duration_secs", "subscription_count"),
    "usage_duration_per_event": _div("total_usage_duration_secs", "usage_event_count"),
    "features_used_per_subscription": _div("unique_features_used", "subscription_count"),
    "error_rate_per_usage": _div("total_error_count", "total_usage_count"),
    "error_count_per_subscription": _div("total_error_count", "subscription_count"),
    "tickets_per_subscription": _div("ticket_count", "subscription_count"),
    "escalation_rate": _div("escalated_ticket_count", "ticket_count"),
    "resolution_hours_per_ticket": _div("avg_resolution_time_hours * ticket_count", "ticket_count"),
    "response_minutes_per_ticket": _div("avg_first_response_time_minutes * ticket_count", "ticket_count"),
    "has_support_tickets": "CAST(ticket_count > 0 AS INTEGER)",
    "has_escalation": "CAST(escalated_ticket_count > 0 AS INTEGER)",
    "mrr_per_subscription": _div("total_mrr", "subscription_count"),
    "arr_per_subscription": _div("total_arr", "subscription_count"),
    "mrr_per_seat": _div("total_mrr", "total_seats"),
    "arr_per_seat": _div("total_arr", "total_seats"),
    "subscriptions_per_seat": _div("subscription_count", "total_seats"),
    "has_trial_subscription": "CAST(trial_subscription_count > 0 AS INTEGER)",
    "has_auto_renew_majority": "CAST(auto_renew_rate >= 0.5 AS INTEGER)",
    "has_churn_history": "CAST(churn_event_count > 0 AS INTEGER)",
    "has_refund_history": "CAST(total_refund_amount_usd > 0 AS INTEGER)",
    "refund_per_churn_event": _div("total_refund_amount_usd", "churn_event_count"),
    "upgrade_before_churn_rate": _div("preceding_upgrade_churn_count", "churn_event_count"),
    "downgrade_before_churn_rate": _div("preceding_downgrade_churn_count", "churn_event_count"),
    "reactivation_related_churn_rate": _div("reactivation_related_churn_count", "churn_event_count"),
}
_A["engagement_minus_friction"] = (
    f"{_z(_A['features_used_per_subscription'])} + {_z(_A['usage_count_per_subscription'])}"
    f" - {_z(_A['error_count_per_subscription'])}"
)
_A["support_pressure_score"] = "CAST(ticket_count + escalated_ticket_count AS DOUBLE)"
_A["commercial_value_score"] = "CAST(total_mrr AS DOUBLE) + CAST(total_arr AS DOUBLE) / 12.0"
assert tuple(_A) == ACCOUNT_FEATURES

ACCOUNT_FEATURES_SQL = f"""
WITH acct AS ({ACCOUNT_TABLE_SQL})
SELECT account_id, {", ".join(f"{e} AS {n}" for n, e in _A.items())},
  CAST(coalesce(churn_flag, false) AS INTEGER) AS target_churn
FROM acct
"""

_SUB_FLAGS = ("is_trial", "churn_flag", "upgrade_flag", "downgrade_flag", "auto_renew_flag")

SUBSCRIPTION_TABLE_SQL = f"""
WITH {_CLEAN_CTES},
  su AS ({SUBSCRIPTION_USAGE_ROLLUP_BODY}), sr AS ({SUPPORT_ROLLUP_BODY}), hr AS ({CHURN_ROLLUP_BODY}),
  ctx AS (SELECT account_id, industry, country, referral_source, signup_date FROM ca WHERE account_id IS NOT NULL)
SELECT cs.subscription_id, cs.account_id, cs.start_date, cs.end_date, cs.plan_tier,
  coalesce(cs.seats, 0) AS seats, coalesce(cs.mrr_amount, 0) AS mrr_amount, coalesce(cs.arr_amount, 0) AS arr_amount,
  cs.is_trial, cs.upgrade_flag, cs.downgrade_flag, cs.churn_flag, cs.billing_frequency, cs.auto_renew_flag,
  {", ".join(f"CASE WHEN cs.{f} THEN 1.0 ELSE 0.0 END AS {f}_num" for f in _SUB_FLAGS)},
  coalesce(CAST(cs.seats AS DOUBLE), 0) AS seats_num, coalesce(CAST(cs.mrr_amount AS DOUBLE), 0) AS mrr_amount_num,
  coalesce(CAST(cs.arr_amount AS DOUBLE), 0) AS arr_amount_num,
  ctx.industry, ctx.country, ctx.referral_source, ctx.signup_date,
  coalesce(su.usage_event_count, 0) AS usage_event_count, coalesce(su.total_usage_count, 0) AS total_usage_count,
  coalesce(su.total_usage_duration_secs, 0) AS total_usage_duration_secs,
  coalesce(su.total_error_count, 0) AS total_error_count, coalesce(su.unique_features_used, 0) AS unique_features_used,
  coalesce(su.beta_feature_usage_rate, 0) AS beta_feature_usage_rate, coalesce(su.avg_usage_count, 0) AS avg_usage_count,
  coalesce(su.avg_usage_duration_secs, 0) AS avg_usage_duration_secs, coalesce(su.avg_error_count, 0) AS avg_error_count,
  coalesce(sr.ticket_count, 0) AS account_ticket_count,
  coalesce(sr.escalated_ticket_count, 0) AS account_escalated_ticket_count,
  coalesce(sr.avg_resolution_time_hours, 0) AS account_avg_resolution_time_hours,
  coalesce(sr.avg_first_response_time_minutes, 0) AS account_avg_first_response_time_minutes,
  coalesce(sr.avg_satisfaction_score, 0) AS account_avg_satisfaction_score,
  coalesce(hr.churn_event_count, 0) AS account_churn_event_count,
  coalesce(hr.total_refund_amount_usd, 0) AS account_total_refund_amount_usd,
  coalesce(hr.reactivation_related_churn_count, 0) AS account_reactivation_related_churn_count,
  coalesce(hr.preceding_upgrade_churn_count, 0) AS account_preceding_upgrade_churn_count,
  coalesce(hr.preceding_downgrade_churn_count, 0) AS account_preceding_downgrade_churn_count,
  CAST(coalesce(cs.churn_flag, false) AS INTEGER) AS target_churn_subscription
FROM cs
LEFT JOIN ctx ON cs.account_id = ctx.account_id
LEFT JOIN su ON cs.subscription_id = su.subscription_id
LEFT JOIN sr ON cs.account_id = sr.account_id
LEFT JOIN hr ON cs.account_id = hr.account_id
"""

_S = {
    "usage_count_per_event": _div("total_usage_count", "usage_event_count"),
    "usage_duration_per_event": _div("total_usage_duration_secs", "usage_event_count"),
    "feature_breadth_ratio": _div("unique_features_used", "usage_event_count"),
    "error_rate_per_usage": _div("total_error_count", "total_usage_count"),
    "mrr_per_seat": _div("mrr_amount_num", "seats_num"),
    "arr_per_seat": _div("arr_amount_num", "seats_num"),
    "has_zero_revenue": "CASE WHEN mrr_amount_num = 0 OR arr_amount_num = 0 THEN 1.0 ELSE 0.0 END",
    "is_paid_subscription": "1.0 - is_trial_num",
    "account_ticket_pressure_per_subscription": "CAST(account_ticket_count AS DOUBLE)",
    "account_escalation_rate": _div("account_escalated_ticket_count", "account_ticket_count"),
    "account_ticket_per_seat": _div("account_ticket_count", "seats_num"),
    "account_refund_per_churn_event": _div("account_total_refund_amount_usd", "account_churn_event_count"),
    "account_upgrade_before_churn_rate": _div("account_preceding_upgrade_churn_count", "account_churn_event_count"),
    "account_downgrade_before_churn_rate": _div("account_preceding_downgrade_churn_count", "account_churn_event_count"),
    "account_reactivation_related_churn_rate": _div("account_reactivation_related_churn_count", "account_churn_event_count"),
    "has_account_churn_history": "CASE WHEN account_churn_event_count > 0 THEN 1.0 ELSE 0.0 END",
    "usage_minus_errors": "CAST(total_usage_count - total_error_count AS DOUBLE)",
    "support_friction_interaction": "CAST(account_ticket_count * total_error_count AS DOUBLE)",
}
_S["trial_low_value_interaction"] = _div("is_trial_num", f"1.0 + {_z(_S['mrr_per_seat'])}")
assert tuple(_S) == SUBSCRIPTION_FEATURES

SUBSCRIPTION_FEATURES_SQL = f"""
WITH st AS ({SUBSCRIPTION_TABLE_SQL})
SELECT subscription_id, {", ".join(f"{e} AS {n}" for n, e in _S.items())}, target_churn_subscription
FROM st
"""

CLASS_BALANCE_SQL = f"""
WITH acct AS ({ACCOUNT_TABLE_SQL}), st AS ({SUBSCRIPTION_TABLE_SQL}),
t AS (SELECT 'target_churn' AS target, CAST(coalesce(churn_flag, false) AS INTEGER) AS class FROM acct
      UNION ALL SELECT 'target_churn_subscription', target_churn_subscription FROM st)
SELECT target, class, count(*) AS row_count,
  count(*) / sum(count(*)) OVER (PARTITION BY target) AS share
FROM t GROUP BY target, class
"""


def _long(source: str, cols) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM {source}" for c in cols)


FEATURE_QUALITY_SQL = f"""
WITH af AS ({ACCOUNT_FEATURES_SQL}), sf AS ({SUBSCRIPTION_FEATURES_SQL}),
long AS (SELECT 'account' AS grain, * FROM ({_long('af', ACCOUNT_FEATURES)})
         UNION ALL SELECT 'subscription', * FROM ({_long('sf', SUBSCRIPTION_FEATURES)}))
SELECT grain, feature, count(*) FILTER (WHERE v IS NULL) AS missing,
  count(*) FILTER (WHERE isinf(v)) AS infinite,
  count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS distinct_values,
  min(v) AS min, max(v) AS max,
  count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) <= 1 AS is_constant,
  count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) <= 2 AS near_constant
FROM long GROUP BY grain, feature
"""

BOUNDED_RATE_CHECKS_SQL = f"""
WITH af AS ({ACCOUNT_FEATURES_SQL}), sf AS ({SUBSCRIPTION_FEATURES_SQL}),
long AS (SELECT 'account' AS grain, * FROM ({_long('af', ACCOUNT_RATE_FEATURES)})
         UNION ALL SELECT 'subscription', * FROM ({_long('sf', SUBSCRIPTION_RATE_FEATURES)}))
SELECT grain, feature, count(*) FILTER (WHERE v < 0) AS below_zero, count(*) FILTER (WHERE v > 1) AS above_one
FROM long GROUP BY grain, feature
"""

_CELLS = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f} AS x, target_churn AS y FROM af WHERE {f} IS NOT NULL" for f in CHI_SQUARE_FLAGS
)

CHI_SQUARE_TESTS_SQL = f"""
WITH af AS ({ACCOUNT_FEATURES_SQL}), cells AS ({_CELLS}),
c AS (SELECT feature,
    CAST(count(*) FILTER (WHERE x = 0 AND y = 0) AS DOUBLE) AS o00, CAST(count(*) FILTER (WHERE x = 0 AND y = 1) AS DOUBLE) AS o01,
    CAST(count(*) FILTER (WHERE x = 1 AND y = 0) AS DOUBLE) AS o10, CAST(count(*) FILTER (WHERE x = 1 AND y = 1) AS DOUBLE) AS o11,
    avg(CASE WHEN x = 0 THEN CAST(y AS DOUBLE) END) AS churn_rate_when_0,
    avg(CASE WHEN x = 1 THEN CAST(y AS DOUBLE) END) AS churn_rate_when_1
  FROM cells GROUP BY feature),
e AS (SELECT *, o00 + o01 + o10 + o11 AS n, o00 + o01 AS r0, o10 + o11 AS r1, o00 + o10 AS k0, o01 + o11 AS k1 FROM c)
SELECT feature,
  CASE WHEN r0 > 0 AND r1 > 0 AND k0 > 0 AND k1 > 0 THEN
    pow(greatest(abs(o00 - r0 * k0 / n) - 0.5, 0), 2) / (r0 * k0 / n)
    + pow(greatest(abs(o01 - r0 * k1 / n) - 0.5, 0), 2) / (r0 * k1 / n)
    + pow(greatest(abs(o10 - r1 * k0 / n) - 0.5, 0), 2) / (r1 * k0 / n)
    + pow(greatest(abs(o11 - r1 * k1 / n) - 0.5, 0), 2) / (r1 * k1 / n) END AS chi_square,
  CASE WHEN r0 > 0 AND r1 > 0 AND k0 > 0 AND k1 > 0 THEN 1 END AS dof,
  churn_rate_when_0, churn_rate_when_1
FROM e
"""

MODELLING_EXPECTED_SQL = {
    "account_features": ACCOUNT_FEATURES_SQL,
    "subscription_table": SUBSCRIPTION_TABLE_SQL,
    "subscription_features": SUBSCRIPTION_FEATURES_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "feature_quality": FEATURE_QUALITY_SQL,
    "bounded_rate_checks": BOUNDED_RATE_CHECKS_SQL,
    "chi_square_tests": CHI_SQUARE_TESTS_SQL,
}
