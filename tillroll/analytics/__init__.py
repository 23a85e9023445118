"""Exact and approximate revenue, customer and product reports."""
