"""Resampling, diagnostics and forecasting for many time series in parallel."""
