"""Fitting, tuning and scoring of regression, classification and clustering models."""
