"""Document quality filtering based on the share of lines that a sequence model tags as content."""
