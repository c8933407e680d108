"""Align the tokens of two tokenizers and count the aligned token id pairs."""
