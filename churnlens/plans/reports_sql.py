"""Expected-result SQL (DuckDB dialect) for reports and audits over the cleaned tables.

Each constant computes the same result as the query of the same name, over views named
after the raw tables (every column text); the cleaning is the shared lenient SQL.
"""

from __future__ import annotations

from churnlens.operators.analytics import ADOPTION_MEASURES, CORRELATION_MEASURES, SEGMENT_SOURCES
from churnlens.operators.quality import CATEGORICAL_COLUMNS, FLAG_COLUMNS, NUMERIC_COLUMNS
from churnlens.plans.cleaning_sql import (
    ACCOUNT_TABLE_SQL, SUBSCRIPTION_USAGE_ROLLUP_BODY, SUPPORT_ROLLUP_BODY, _CLEAN_CTES, _clean_column, _missing,
)
from churnlens.schemas import RAW_COLUMNS, kind_of

_ALIAS = {"accounts": "ca", "subscriptions": "cs", "feature_usage": "cu", "support_tickets": "ct",
          "churn_events": "cc"}


def _with(body: str) -> str:
    return f"WITH {_CLEAN_CTES}\n{body}"


def _freq(table_alias: str, table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, "
            f"count(*) AS row_count, 100.0 * count(*) / (SELECT count(*) FROM {table_alias}) AS pct "
            f"FROM {table_alias} GROUP BY {col}")


_FREQ = [("ca", "accounts", c) for c in ("industry", "country", "referral_source", "plan_tier", "is_trial", "churn_flag")]
_FREQ += [("cs", "subscriptions", c) for c in ("plan_tier", "billing_frequency", "is_trial", "churn_flag")]
_FREQ += [("cu", "feature_usage", "is_beta_feature")]
_FREQ += [("ct", "support_tickets", c) for c in ("priority", "escalation_flag", "satisfaction_score")]
_FREQ += [("cc", "churn_events", "reason_code")]

DIMENSION_FREQUENCIES_SQL = _with("\nUNION ALL\n".join(_freq(*f) for f in _FREQ))

CUSTOMER_BASE_KPIS_SQL = _with("""
SELECT (SELECT count(*) FROM ca) AS total_accounts,
  (SELECT count(DISTINCT account_id) FROM ca) AS distinct_accounts,
  (SELECT count(*) FILTER (WHERE is_trial) FROM ca) AS trial_accounts,
  (SELECT count(*) FILTER (WHERE churn_flag) FROM ca) AS churned_accounts,
  (SELECT count(*) FROM cs) AS total_subscriptions,
  (SELECT count(DISTINCT subscription_id) FROM cs) AS distinct_subscriptions,
  (SELECT count(*) FILTER (WHERE is_trial) FROM cs) AS trial_subscriptions,
  (SELECT count(*) FILTER (WHERE churn_flag) FROM cs) AS churned_subscriptions
""")

REVENUE_BY_PLAN_SQL = _with("""
SELECT plan_tier, count(*) AS subscription_count,
  CAST(sum(mrr_amount) AS DECIMAL(22,2)) AS total_mrr, avg(CAST(mrr_amount AS DOUBLE)) AS mean_mrr,
  median(CAST(mrr_amount AS DOUBLE)) AS median_mrr,
  CAST(sum(arr_amount) AS DECIMAL(22,2)) AS total_arr, avg(CAST(arr_amount AS DOUBLE)) AS mean_arr,
  median(CAST(arr_amount AS DOUBLE)) AS median_arr
FROM cs WHERE plan_tier IS NOT NULL GROUP BY plan_tier
""")

REVENUE_BY_BILLING_SQL = _with("""
SELECT billing_frequency, count(*) AS subscription_count,
  CAST(sum(mrr_amount) AS DECIMAL(22,2)) AS total_mrr, avg(CAST(mrr_amount AS DOUBLE)) AS mean_mrr,
  CAST(sum(arr_amount) AS DECIMAL(22,2)) AS total_arr, avg(CAST(arr_amount AS DOUBLE)) AS mean_arr
FROM cs WHERE billing_frequency IS NOT NULL GROUP BY billing_frequency
""")


def _rate(alias: str, table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS dimension, CAST({col} AS VARCHAR) AS value, "
            f"count(*) AS row_count, count(*) FILTER (WHERE churn_flag) AS churned, "
            f"(count(*) FILTER (WHERE churn_flag)) / count(*) AS churn_rate "
            f"FROM {alias} WHERE {col} IS NOT NULL GROUP BY {col}")


CHURN_RATE_BY_DIMENSION_SQL = _with("\nUNION ALL\n".join(
    [_rate("ca", "accounts", c) for c in ("industry", "country", "referral_source", "plan_tier")]
    + [_rate("cs", "subscriptions", c) for c in ("plan_tier", "billing_frequency", "is_trial", "auto_renew_flag")]
))

SUPPORT_KPIS_SQL = _with("""
SELECT count(*) AS ticket_rows, count(DISTINCT ticket_id) AS distinct_tickets,
  count(DISTINCT account_id) AS distinct_accounts,
  count(*) FILTER (WHERE escalation_flag) AS escalated,
  100.0 * count(*) FILTER (WHERE escalation_flag) / count(*) AS escalated_pct,
  count(satisfaction_score_analytical) AS rated,
  count(*) FILTER (WHERE satisfaction_score = 0) AS unrated,
  avg(satisfaction_score_analytical) AS mean_rated_score
FROM ct
""")

SUPPORT_BY_PRIORITY_SQL = _with("""
SELECT priority, count(*) AS ticket_count,
  avg(CASE WHEN escalation_flag THEN 1.0 ELSE 0.0 END) AS escalation_rate,
  avg(CAST(resolution_time_hours AS DOUBLE)) AS mean_resolution_hours,
  median(CAST(resolution_time_hours AS DOUBLE)) AS median_resolution_hours,
  avg(first_response_time_minutes) AS mean_first_response_minutes,
  median(CAST(first_response_time_minutes AS DOUBLE)) AS median_first_response_minutes,
  avg(satisfaction_score_analytical) AS mean_rated_score,
  median(CAST(satisfaction_score_analytical AS DOUBLE)) AS median_rated_score,
  count(satisfaction_score_analytical) AS rated_count
FROM ct WHERE priority IS NOT NULL GROUP BY priority
""")

CHURN_KPIS_SQL = _with("""
SELECT count(*) AS event_rows, count(DISTINCT churn_event_id) AS distinct_events,
  count(DISTINCT account_id) AS distinct_accounts,
  CAST(sum(refund_amount_usd) AS DECIMAL(22,2)) AS total_refund,
  avg(CAST(refund_amount_usd AS DOUBLE)) AS mean_refund,
  count(*) FILTER (WHERE refund_amount_usd > 0) AS refunded_events,
  count(*) FILTER (WHERE is_reactivation) AS reactivation,
  100.0 * count(*) FILTER (WHERE is_reactivation) / count(*) AS reactivation_pct,
  count(*) FILTER (WHERE preceding_upgrade_flag) AS prior_upgrade,
  100.0 * count(*) FILTER (WHERE preceding_upgrade_flag) / count(*) AS prior_upgrade_pct,
  count(*) FILTER (WHERE preceding_downgrade_flag) AS prior_downgrade,
  100.0 * count(*) FILTER (WHERE preceding_downgrade_flag) / count(*) AS prior_downgrade_pct
FROM cc
""")

REFUNDS_BY_REASON_SQL = _with("""
SELECT reason_code, count(*) AS events, CAST(sum(refund_amount_usd) AS DECIMAL(22,2)) AS total_refund,
  avg(CAST(refund_amount_usd AS DOUBLE)) AS mean_refund,
  count(*) FILTER (WHERE refund_amount_usd > 0) AS refunded_events
FROM cc WHERE reason_code IS NOT NULL GROUP BY reason_code
""")

BUSINESS_RULE_COUNTS_SQL = _with("""
SELECT (SELECT count(*) FILTER (WHERE satisfaction_score = 0) FROM ct) AS zero_satisfaction,
  (SELECT count(*) FILTER (WHERE mrr_amount = 0) FROM cs) AS zero_mrr,
  (SELECT count(*) FILTER (WHERE arr_amount = 0) FROM cs) AS zero_arr,
  (SELECT count(*) FILTER (WHERE mrr_amount = 0 OR arr_amount = 0) FROM cs) AS zero_mrr_or_arr,
  (SELECT count(*) FILTER (WHERE usage_count = 0) FROM cu) AS zero_usage_count,
  (SELECT count(*) FILTER (WHERE usage_duration_secs = 0) FROM cu) AS zero_duration,
  (SELECT count(*) FILTER (WHERE usage_count = 0 AND usage_duration_secs = 0) FROM cu) AS zero_count_and_duration
""")

ZERO_USAGE_AUDIT_SQL = _with("""
SELECT feature_name, count(*) AS usage_rows,
  count(*) FILTER (WHERE usage_count = 0) AS zero_count_rows,
  count(*) FILTER (WHERE usage_duration_secs = 0) AS zero_duration_rows,
  count(*) FILTER (WHERE usage_count = 0 AND error_count > 0) AS zero_count_with_errors,
  count(*) FILTER (WHERE usage_count = 0 AND usage_duration_secs = 0 AND error_count = 0) AS all_zero_rows
FROM cu WHERE feature_name IS NOT NULL GROUP BY feature_name
""")

ARR_CONSISTENCY_SQL = _with("""
SELECT subscription_id, mrr_amount, arr_amount, CAST(mrr_amount * 12 AS DECIMAL(14,2)) AS expected_arr,
  CAST(arr_amount - mrr_amount * 12 AS DECIMAL(14,2)) AS difference
FROM cs WHERE mrr_amount IS NOT NULL AND arr_amount IS NOT NULL AND arr_amount <> mrr_amount * 12
""")

ZERO_REVENUE_AUDIT_SQL = _with("\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, count(*) AS subscription_count,
  count(*) FILTER (WHERE mrr_amount = 0 OR arr_amount = 0) AS zero_revenue_count,
  (count(*) FILTER (WHERE mrr_amount = 0 OR arr_amount = 0)) / count(*) AS zero_revenue_rate
FROM cs WHERE {d} IS NOT NULL GROUP BY {d}""" for d in ("is_trial", "churn_flag", "plan_tier")
))

TEMPORAL_VIOLATIONS_SQL = _with("""
SELECT 'subscriptions' AS table_name, subscription_id AS record_id,
  CAST(start_date AS TIMESTAMP) AS start_value, CAST(end_date AS TIMESTAMP) AS end_value
FROM cs WHERE start_date > end_date
UNION ALL
SELECT 'support_tickets', ticket_id, submitted_at, closed_at FROM ct WHERE submitted_at > closed_at
""")

SATISFACTION_AUDIT_SQL = _with("""
SELECT satisfaction_score, count(*) AS ticket_count,
  avg(CASE WHEN closed_at IS NOT NULL THEN 1.0 ELSE 0.0 END) AS closed_share,
  satisfaction_score BETWEEN 1 AND 5 AS is_rated,
  coalesce(satisfaction_score IS NOT NULL AND NOT (satisfaction_score BETWEEN 0 AND 5), false) AS out_of_range
FROM ct GROUP BY satisfaction_score
""")

TOP_FEATURES_SQL = _with("""
WITH per AS (
  SELECT feature_name, count(*) AS rows, CAST(coalesce(sum(usage_count), 0) AS BIGINT) AS usage_count,
    CAST(coalesce(sum(usage_duration_secs), 0) AS BIGINT) AS usage_duration_secs,
    CAST(coalesce(sum(error_count), 0) AS BIGINT) AS error_count
  FROM cu WHERE feature_name IS NOT NULL GROUP BY feature_name),
long AS (
  SELECT 'rows' AS metric, feature_name, rows AS value FROM per
  UNION ALL SELECT 'usage_count', feature_name, usage_count FROM per
  UNION ALL SELECT 'usage_duration_secs', feature_name, usage_duration_secs FROM per
  UNION ALL SELECT 'error_count', feature_name, error_count FROM per),
ranked AS (
  SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC, feature_name) AS INTEGER) AS rank,
    feature_name, value FROM long)
SELECT metric, rank, feature_name, value FROM ranked WHERE rank <= 10
""".replace("WITH per AS (", ", per AS (", 1))

FEATURE_ERROR_RATES_SQL = _with("""
, per AS (
  SELECT feature_name, CAST(coalesce(sum(error_count), 0) AS BIGINT) AS total_errors,
    CAST(coalesce(sum(usage_count), 0) AS BIGINT) AS total_usage
  FROM cu WHERE feature_name IS NOT NULL GROUP BY feature_name),
rated AS (
  SELECT *, CASE WHEN total_usage <> 0 THEN total_errors / total_usage END AS error_rate FROM per)
SELECT CAST(row_number() OVER (ORDER BY error_rate DESC NULLS LAST, feature_name) AS INTEGER) AS rank,
  feature_name, total_errors, total_usage, error_rate
FROM rated QUALIFY rank <= 10
""")

REPEAT_CHURNERS_SQL = _with("""
, per AS (
  SELECT account_id, count(*) AS churn_events,
    CAST(coalesce(sum(refund_amount_usd), 0) AS DECIMAL(22,2)) AS total_refund,
    coalesce(bool_or(is_reactivation), false) AS any_reactivation,
    coalesce(bool_or(preceding_upgrade_flag), false) AS any_prior_upgrade,
    coalesce(bool_or(preceding_downgrade_flag), false) AS any_prior_downgrade
  FROM cc WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT CAST(row_number() OVER (ORDER BY churn_events DESC, account_id) AS INTEGER) AS rank, *
FROM per QUALIFY rank <= 10
""")

SUPPORT_BURDEN_TOP_SQL = _with(f"""
, sr AS ({SUPPORT_ROLLUP_BODY})
SELECT 'tickets' AS ranking, CAST(row_number() OVER (ORDER BY ticket_count DESC, account_id) AS INTEGER) AS rank, *
FROM sr QUALIFY rank <= 10
UNION ALL
SELECT 'escalations', CAST(row_number() OVER (ORDER BY escalated_ticket_count DESC, account_id) AS INTEGER), *
FROM sr QUALIFY row_number() OVER (ORDER BY escalated_ticket_count DESC, account_id) <= 10
""")

USAGE_BY_PLAN_SQL = _with(f"""
, su AS ({SUBSCRIPTION_USAGE_ROLLUP_BODY})
SELECT s.plan_tier, count(*) AS subscriptions,
  avg(u.unique_features_used) AS mean_unique_features, avg(u.total_usage_count) AS mean_total_usage,
  avg(u.total_usage_duration_secs) AS mean_total_duration_secs, avg(u.total_error_count) AS mean_total_errors,
  avg(CASE WHEN u.beta_feature_usage_rate > 0 THEN 1.0 ELSE 0.0 END) AS beta_share
FROM su u JOIN cs s ON u.subscription_id = s.subscription_id
WHERE s.plan_tier IS NOT NULL GROUP BY s.plan_tier
""")

PLAN_PROFILE_SQL = f"""
WITH acct AS ({ACCOUNT_TABLE_SQL})
SELECT plan_tier, count(*) AS accounts, avg(CAST(total_mrr AS DOUBLE)) AS mean_total_mrr,
  avg(unique_features_used) AS mean_unique_features_used, avg(total_usage_count) AS mean_total_usage_count,
  avg(total_error_count) AS mean_total_error_count, avg(ticket_count) AS mean_ticket_count,
  avg(avg_satisfaction_score) AS mean_avg_satisfaction_score, avg(churn_flag_num) AS churn_rate
FROM acct WHERE plan_tier IS NOT NULL GROUP BY plan_tier
"""

RISK_SCORE_TOP_SQL = f"""
WITH acct AS ({ACCOUNT_TABLE_SQL}),
med AS (SELECT median(total_error_count) AS me, median(ticket_count) AS mt,
               median(avg_satisfaction_score) AS ms, median(unique_features_used) AS mf FROM acct),
scored AS (
  SELECT acct.*, CAST(2 * churn_flag_num + (total_error_count > me)::INT + (ticket_count > mt)::INT
    + (avg_satisfaction_score < ms)::INT + (unique_features_used < mf)::INT AS INTEGER) AS risk_score
  FROM acct, med)
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, account_id) AS INTEGER) AS rank, account_id, risk_score,
  churn_flag_num, total_error_count, ticket_count, avg_satisfaction_score, unique_features_used
FROM scored QUALIFY rank <= 15
"""

def _domain(alias: str, table: str, col: str, top: int | None) -> str:
    keep = f"WHERE rank <= {top}" if top else ""
    return (f"SELECT * FROM (SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, "
            f"count(*) AS row_count, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST({col} AS VARCHAR)) AS INTEGER) AS rank "
            f"FROM {alias} WHERE {col} IS NOT NULL GROUP BY {col}) {keep}")


VALUE_DOMAINS_SQL = _with("\nUNION ALL\n".join(
    [_domain(_ALIAS[t], t, c, 10) for t, cs_ in CATEGORICAL_COLUMNS.items() for c in cs_]
    + [_domain(_ALIAS[t], t, c, None) for t, cs_ in FLAG_COLUMNS.items() for c in cs_]
))


def _describe(alias: str, table: str, col: str) -> str:
    v = f"CAST({col} AS DOUBLE)"
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count({v}) AS count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS p25, "
            f"quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM {alias}")


NUMERIC_DESCRIBE_SQL = _with("\nUNION ALL\n".join(
    _describe(_ALIAS[t], t, c) for t, cols in NUMERIC_COLUMNS.items() for c in cols
))


def _clean_names(table: str) -> list[str]:
    extra = ["satisfaction_score_analytical"] if table == "support_tickets" else []
    return list(RAW_COLUMNS[table]) + extra


MISSING_PROFILE_SQL = _with("SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_pct FROM {_ALIAS[t]}"
    for t in RAW_COLUMNS for c in _clean_names(t)
) + ") WHERE missing_count > 0")

UNPARSED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, count(*) AS row_count FROM {t} "
    f"WHERE NOT {_missing(c)} AND ({_clean_column(t, c)}) IS NULL GROUP BY {c}"
    for t in RAW_COLUMNS for c in RAW_COLUMNS[t] if kind_of(t, c) != "text"
)


def _concentration(col: str, alias: str, n: int) -> str:
    return f"(SELECT CAST(sum({col}) AS DECIMAL(22,2)) FROM (SELECT {col} FROM {alias} WHERE {col} IS NOT NULL ORDER BY {col} DESC LIMIT {n}))"


REVENUE_CONCENTRATION_SQL = _with("\nUNION ALL\n".join(
    f"""SELECT {n} AS top_n, {_concentration('mrr_amount', 'cs', n)} AS top_mrr,
  (SELECT CAST(sum(mrr_amount) AS DECIMAL(22,2)) FROM cs) AS total_mrr,
  CASE WHEN (SELECT sum(mrr_amount) FROM cs) <> 0
    THEN 100.0 * CAST({_concentration('mrr_amount', 'cs', n)} AS DOUBLE) / CAST((SELECT sum(mrr_amount) FROM cs) AS DOUBLE) END AS share_pct"""
    for n in (10, 50)
))

REFUND_CONCENTRATION_SQL = _with(f"""
SELECT {_concentration('refund_amount_usd', 'cc', 10)} AS top_refunds,
  (SELECT CAST(sum(refund_amount_usd) AS DECIMAL(22,2)) FROM cc) AS total_refunds,
  CASE WHEN (SELECT sum(refund_amount_usd) FROM cc) > 0
    THEN 100.0 * CAST({_concentration('refund_amount_usd', 'cc', 10)} AS DOUBLE)
         / CAST((SELECT sum(refund_amount_usd) FROM cc) AS DOUBLE) END AS share_pct
""")

FEATURE_ADOPTION_SQL = _with(f"""
, su AS ({SUBSCRIPTION_USAGE_ROLLUP_BODY}),
long AS ({" UNION ALL ".join(f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM su" for m in ADOPTION_MEASURES)}
  UNION ALL SELECT 'used_beta', CASE WHEN beta_feature_usage_rate > 0 THEN 1.0 ELSE 0.0 END FROM su)
SELECT measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY measure
""")

CORRELATION_MATRIX_SQL = f"""
WITH acct AS ({ACCOUNT_TABLE_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, corr(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)) AS correlation FROM acct"
    for x in CORRELATION_MEASURES for y in CORRELATION_MEASURES
)

_SEGMENTED = f"""
WITH acct AS ({ACCOUNT_TABLE_SQL}),
numbered AS (SELECT *, count(*) OVER () AS _n,
  {", ".join(f"row_number() OVER (ORDER BY CAST({src} AS DOUBLE), account_id) AS _r_{label}" for label, src in SEGMENT_SOURCES)}
  FROM acct),
segmented AS (SELECT account_id, churn_flag_num,
  {", ".join(f"CASE greatest(1, CASE WHEN _n = 1 THEN 1 ELSE CAST(ceil(3.0 * (_r_{label} - 1) / (_n - 1)) AS INTEGER) END) WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' ELSE 'High' END AS {label}" for label, _ in SEGMENT_SOURCES)}
  FROM numbered)
"""

CHURN_BY_SEGMENT_SQL = _SEGMENTED + "\nUNION ALL\n".join(
    f"SELECT '{label}' AS segment, {label} AS label, count(*) AS accounts, sum(churn_flag_num) AS churned, "
    f"sum(churn_flag_num) / count(*) AS churn_rate FROM segmented GROUP BY {label}"
    for label, _ in SEGMENT_SOURCES
)

ACCOUNT_SEGMENTS_SQL = _SEGMENTED + f"SELECT account_id, {', '.join(label for label, _ in SEGMENT_SOURCES)} FROM segmented"

COHORT_CHURN_SQL = f"""
WITH acct AS ({ACCOUNT_TABLE_SQL})
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, count(*) AS accounts,
  CAST(sum(churn_flag_num) AS BIGINT) AS churned_accounts, avg(churn_flag_num) AS churn_rate,
  avg(CAST(total_mrr AS DOUBLE)) AS mean_total_mrr
FROM acct GROUP BY 1
"""

CHURN_REASON_TREND_SQL = _with("""
SELECT reason_code, CAST(date_trunc('quarter', churn_date) AS DATE) AS quarter_start, count(*) AS events,
  CAST(coalesce(sum(refund_amount_usd), 0) AS DECIMAL(22,2)) AS total_refund,
  count(*) FILTER (WHERE is_reactivation) AS reactivations, count(DISTINCT account_id) AS accounts
FROM cc WHERE reason_code IS NOT NULL AND churn_date IS NOT NULL GROUP BY 1, 2
""")


REPORTS_EXPECTED_SQL = {
    "dimension_frequencies": DIMENSION_FREQUENCIES_SQL,
    "customer_base_kpis": CUSTOMER_BASE_KPIS_SQL,
    "revenue_by_plan": REVENUE_BY_PLAN_SQL,
    "revenue_by_billing": REVENUE_BY_BILLING_SQL,
    "churn_rate_by_dimension": CHURN_RATE_BY_DIMENSION_SQL,
    "support_kpis": SUPPORT_KPIS_SQL,
    "support_by_priority": SUPPORT_BY_PRIORITY_SQL,
    "churn_kpis": CHURN_KPIS_SQL,
    "refunds_by_reason": REFUNDS_BY_REASON_SQL,
    "business_rule_counts": BUSINESS_RULE_COUNTS_SQL,
    "zero_usage_audit": ZERO_USAGE_AUDIT_SQL,
    "arr_consistency": ARR_CONSISTENCY_SQL,
    "zero_revenue_audit": ZERO_REVENUE_AUDIT_SQL,
    "temporal_violations": TEMPORAL_VIOLATIONS_SQL,
    "satisfaction_audit": SATISFACTION_AUDIT_SQL,
    "top_features": TOP_FEATURES_SQL,
    "feature_error_rates": FEATURE_ERROR_RATES_SQL,
    "repeat_churners": REPEAT_CHURNERS_SQL,
    "support_burden_top": SUPPORT_BURDEN_TOP_SQL,
    "usage_by_plan": USAGE_BY_PLAN_SQL,
    "plan_profile": PLAN_PROFILE_SQL,
    "risk_score_top": RISK_SCORE_TOP_SQL,
    "value_domains": VALUE_DOMAINS_SQL,
    "numeric_describe": NUMERIC_DESCRIBE_SQL,
    "missing_profile": MISSING_PROFILE_SQL,
    "unparsed_values": UNPARSED_VALUES_SQL,
    "revenue_concentration": REVENUE_CONCENTRATION_SQL,
    "refund_concentration": REFUND_CONCENTRATION_SQL,
    "feature_adoption": FEATURE_ADOPTION_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "churn_by_segment": CHURN_BY_SEGMENT_SQL,
    "account_segments": ACCOUNT_SEGMENTS_SQL,
    "cohort_churn": COHORT_CHURN_SQL,
    "churn_reason_trend": CHURN_REASON_TREND_SQL,
}
