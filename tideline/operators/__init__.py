"""Operators: DataFrame-to-DataFrame transformations from log lines to fact tables."""
