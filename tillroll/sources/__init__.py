"""Data sources and sinks: input tables, delivered files, exports and synthetic data."""
