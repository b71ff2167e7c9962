"""Shared column expressions (parsing, rounding, ratios, bins) and moments."""
