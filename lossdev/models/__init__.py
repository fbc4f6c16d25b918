"""Supervised models trained on labelled claims and payments. Reserve calculations do not depend on them."""
