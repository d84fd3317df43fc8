"""Low-cost approximate checks on landed data that shuffle small sketches instead of rows."""
