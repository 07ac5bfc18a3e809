"""Statistical models of cleaned sales: clustering, regression and forecasting."""
