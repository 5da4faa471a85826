"""Next-hour price forecasting: sample preparation, training, scoring and baselines."""
