"""DataFrame-to-DataFrame operators: features, scores, older score model,
data quality, reports and skew-safe ranking."""
