"""Spatial joins and clustering for geographic coordinates and feature vectors."""
