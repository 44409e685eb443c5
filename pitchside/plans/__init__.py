"""End-to-end jobs: each reads the roster tables and returns a DataFrame."""
