"""Statistical models: risk scores, revenue forecasts, customer segments and the expected impact of fixes."""
