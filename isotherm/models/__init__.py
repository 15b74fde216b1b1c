"""Statistical modeling jobs: clustering, regression, forecasting and time series correction."""
