"""Models fitted to forecasts and surveys. Rows stay in Spark; only aggregates are collected."""
