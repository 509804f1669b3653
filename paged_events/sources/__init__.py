"""Data sources: stored tables, landed pages and live feeds."""
