"""Data quality audits of landed rows: constraint violations, and data that is corrected or dropped on load."""
