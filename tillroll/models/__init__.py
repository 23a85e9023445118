"""Segmentation, scoring, forecasting and recommendation models trained on warehouse data."""
