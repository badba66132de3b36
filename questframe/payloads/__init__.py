"""Validation and flattening of raw API responses into tables."""
