"""Reusable DataFrame operators: exact ratios, skew-resistant joins, regression, sketches."""
