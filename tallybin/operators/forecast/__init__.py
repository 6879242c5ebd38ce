"""Usage time series, baseline forecasts, feature tables and monitoring metrics."""
