"""churnlens: churn and retention analytics for subscription businesses on Apache Spark.

The library turns five raw exports of a subscription business (accounts, subscriptions,
feature usage, support tickets and churn events) into typed and cleaned tables, quality
audits, account- and subscription-level analytical tables, descriptive reports, engineered
features, statistical tests and churn classifiers.  Every step is a DataFrame-in,
DataFrame-out operator built from Spark SQL expressions, so Catalyst plans it and the work
spreads over the cluster.
"""

__version__ = "0.1.0"
