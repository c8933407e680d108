"""Convert reply trees into formatted conversations with a loss mask."""
