"""Lightweight models for flagging suspect values. Each takes a `path` to a store or a landing directory."""
