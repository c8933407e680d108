"""Corpus deduplication at the document, line, phrase and byte-string level."""
