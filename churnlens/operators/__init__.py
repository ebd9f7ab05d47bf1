"""DataFrame-in, DataFrame-out operators for cleaning, auditing, integrating, reporting,
feature engineering, testing and modelling churn data."""
