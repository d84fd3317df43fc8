"""Queries over the loaded catalog. Each takes the `path` of a store root or a landing directory."""
