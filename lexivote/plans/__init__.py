"""Query plan building blocks that keep tasks balanced on large, skewed data."""
