"""Descriptive statistics, correlations and hypothesis tests."""
