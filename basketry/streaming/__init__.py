"""Continuous cleaning of arriving load files and incremental maintenance of customer tables."""
