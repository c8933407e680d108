"""Weakly supervised toxicity scoring: labelling functions, a label model and a linear classifier."""
