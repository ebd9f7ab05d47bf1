"""Expected-result SQL (DuckDB dialect) for reports over customers' lifetimes and for typing differences.

Each constant computes the same result as the query of the same name, over views named after the
raw tables.  Months and quarters are listed one by one and tested against each row.
"""

from __future__ import annotations

from churnlens.operators.stats import CHI_SQUARE_FLAGS
from churnlens.plans.cleaning_sql import ACCOUNT_TABLE_SQL, _clean_column
from churnlens.plans.modelling_sql import _A
from churnlens.plans.reports_sql import _with
from churnlens.plans.staging_sql import _typed_column
from churnlens.schemas import RAW_COLUMNS

LIFETIME_REVENUE_BY_SOURCE_SQL = _with("""
SELECT referral_source, count(DISTINCT account_id) AS accounts, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(refunds), 0) AS refunds,
  CASE WHEN count(account_id) > 0 THEN CAST(coalesce(sum(revenue), 0) - coalesce(sum(refunds), 0) AS DOUBLE) / count(account_id) END
    AS net_revenue_per_account
FROM (SELECT DISTINCT referral_source, account_id FROM ca) a
LEFT JOIN (SELECT account_id AS k, sum(mrr_amount) AS revenue FROM cs
  JOIN (SELECT last_day(CAST(m AS DATE)) AS d FROM generate_series(DATE '1940-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m))
    ON start_date <= d AND (end_date IS NULL OR end_date > d) GROUP BY 1) ON k = account_id
LEFT JOIN (SELECT account_id AS r, sum(refund_amount_usd) AS refunds FROM cc GROUP BY 1) ON r = account_id
GROUP BY referral_source
""")

EARLY_FEATURES_AND_CHURN_SQL = _with(""", counted AS (SELECT row_number() OVER () AS id, subscription_id, start_date,
    coalesce(end_date - start_date BETWEEN 30 AND 179, false) AS ended FROM cs
  WHERE subscription_id IS NOT NULL AND start_date + 179 <= DATE '2024-12-31' AND (end_date IS NULL OR end_date >= start_date + 30)),
early AS (SELECT DISTINCT feature_name, id FROM counted JOIN cu USING (subscription_id)
  WHERE feature_name IS NOT NULL AND usage_date BETWEEN start_date AND start_date + 29)
SELECT f.feature_name, count(early.id) AS early_users, avg(CAST(ended AS INTEGER)) FILTER (WHERE early.id IS NOT NULL) AS early_users_ended_rate,
  avg(CAST(ended AS INTEGER)) FILTER (WHERE early.id IS NULL) AS others_ended_rate
FROM (SELECT DISTINCT feature_name FROM early) f CROSS JOIN counted
LEFT JOIN early ON early.feature_name = f.feature_name AND early.id = counted.id GROUP BY f.feature_name
""")

_USAGE = "(SELECT account_id, usage_date, usage_count, error_count FROM cu JOIN cs USING (subscription_id))"


def _monthly(value: str, source: str, condition: str) -> str:
    return f"coalesce((SELECT {value} FROM {source} x WHERE x.account_id = a.account_id AND {condition}), 0)"


_SAME_MONTH = "date_trunc('month', x.{}) = m"
_RUNNING = "x.start_date <= last_day(m) AND (x.end_date IS NULL OR x.end_date > last_day(m))"

DASHBOARD_MONTHLY_MART_SQL = _with(f"""
SELECT a.account_id, m AS month, {_monthly('count(*)', 'cs', _RUNNING)} AS active_subscriptions, {_monthly('sum(mrr_amount)', 'cs', _RUNNING)} AS mrr,
  {_monthly('sum(usage_count)', _USAGE, _SAME_MONTH.format('usage_date'))} AS usage_count,
  {_monthly('sum(error_count)', _USAGE, _SAME_MONTH.format('usage_date'))} AS error_count,
  {_monthly('count(*)', 'ct', _SAME_MONTH.format('submitted_at'))} AS ticket_count,
  {_monthly('count(*) FILTER (WHERE escalation_flag)', 'ct', _SAME_MONTH.format('submitted_at'))} AS escalated_ticket_count,
  {_monthly('count(*)', 'cc', _SAME_MONTH.format('churn_date'))} AS churn_event_count,
  {_monthly('sum(refund_amount_usd)', 'cc', _SAME_MONTH.format('churn_date'))} AS refund_amount_usd
FROM (SELECT DISTINCT account_id FROM ca WHERE account_id IS NOT NULL) a
CROSS JOIN (SELECT CAST(m AS DATE) AS m FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m))
""")

USAGE_DROP_ALERTS_SQL = _with(f"""
SELECT account_id, q AS quarter, now AS usage_count, before AS previous_usage_count FROM (
  SELECT account_id, q, coalesce(sum(usage_count) FILTER (WHERE usage_date >= q AND usage_date < q + INTERVAL 3 MONTH), 0) AS now,
    coalesce(sum(usage_count) FILTER (WHERE usage_date < q AND usage_date >= q - INTERVAL 3 MONTH), 0) AS before
  FROM {_USAGE} CROSS JOIN (SELECT CAST(q AS DATE) AS q FROM generate_series(DATE '2023-04-01', DATE '2024-10-01', INTERVAL 3 MONTH) t(q))
  WHERE account_id IS NOT NULL GROUP BY account_id, q)
WHERE before > 0 AND 2 * now < before
""")

_ODDS = """SELECT '{f}' AS feature, industry, country, referral_source, plan_tier, count(*) AS n,
  count(*) FILTER (WHERE {f} = 1 AND churned) AS a, count(*) FILTER (WHERE {f} = 1 AND NOT churned) AS b,
  count(*) FILTER (WHERE {f} = 0 AND churned) AS c, count(*) FILTER (WHERE {f} = 0 AND NOT churned) AS d FROM flagged GROUP BY ALL"""

ADJUSTED_CHURN_ODDS_SQL = f"""
WITH acct AS ({ACCOUNT_TABLE_SQL}),
flagged AS (SELECT *, coalesce(churn_flag, false) AS churned, {', '.join(f'{_A[f]} AS {f}' for f in CHI_SQUARE_FLAGS)} FROM acct),
cells AS ({' UNION ALL '.join(_ODDS.format(f=f) for f in CHI_SQUARE_FLAGS)})
SELECT feature, CAST(sum(a) * sum(d) AS DOUBLE) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
  sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio FROM cells GROUP BY feature
"""

TYPING_DIFFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE s IS NOT DISTINCT FROM l) AS same_rows,
  count(*) FILTER (WHERE s IS NOT NULL AND l IS NULL) AS strict_only_rows, count(*) FILTER (WHERE s IS NULL AND l IS NOT NULL) AS lenient_only_rows,
  count(*) FILTER (WHERE s <> l) AS different_rows FROM (SELECT {_typed_column(t, c)} AS s, {_clean_column(t, c)} AS l FROM {t})"""
    for t, columns in RAW_COLUMNS.items() for c in columns)

LIFETIME_EXPECTED_SQL = {
    "usage_drop_alerts": USAGE_DROP_ALERTS_SQL,
    "adjusted_churn_odds": ADJUSTED_CHURN_ODDS_SQL,
    "typing_differences": TYPING_DIFFERENCES_SQL,
}
