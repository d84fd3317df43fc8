"""Change detection between consecutive snapshots."""
