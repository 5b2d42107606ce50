"""Data sources and storage: input tables, line streams and stored tables."""
