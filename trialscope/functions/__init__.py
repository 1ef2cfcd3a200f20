"""Spark column expressions: time arithmetic, statistics and histogram binning."""
