"""Models for forecasting the daily maximum: random forest and trend with seasonality."""
