"""Audit reports on loaded, dropped, repeated and duplicated records."""
