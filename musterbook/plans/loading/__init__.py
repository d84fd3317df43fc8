"""Merge successive snapshots into tables and reconcile the row counts."""
