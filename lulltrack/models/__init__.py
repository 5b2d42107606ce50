"""Models of sessions and keys, fitted on Spark."""
