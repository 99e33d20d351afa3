"""End-to-end jobs: each reads named tables from a data folder and returns a DataFrame."""
