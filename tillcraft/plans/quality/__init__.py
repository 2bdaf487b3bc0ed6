"""Data quality checks. Each check returns its findings as a DataFrame."""
