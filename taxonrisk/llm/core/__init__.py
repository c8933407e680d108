"""Shared utilities for text operators: row handling, hashing, anchors and connected components."""
