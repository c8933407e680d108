"""Reusable DataFrame transformations for the feature pipeline and reports."""
