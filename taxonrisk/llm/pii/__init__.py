"""Detect and redact PII using fixed rules and boosted trees over high-recall candidates."""
