"""Operators: DataFrame-in, DataFrame-out functions over fleet tables."""
