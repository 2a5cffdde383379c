"""DataFrame operators: joins, revenue metrics, skew remedies, data quality,
customer features, generation and churn modelling."""
