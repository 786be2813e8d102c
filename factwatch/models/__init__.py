"""Checks trained on historical data: forecasts, fault scores, imputation and spending patterns."""
