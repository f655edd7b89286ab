"""Models for forecasting, forecast bias correction and city clustering."""
