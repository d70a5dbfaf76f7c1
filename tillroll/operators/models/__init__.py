"""Statistical models that support the KPIs: forecasts, customer scores and regressions."""
