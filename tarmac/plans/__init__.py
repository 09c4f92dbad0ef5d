"""End-to-end jobs: each takes (spark, data folder) and returns a result DataFrame."""
