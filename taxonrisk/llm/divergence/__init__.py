"""Audit the lexical divergence of each source from other sources in the same language."""
