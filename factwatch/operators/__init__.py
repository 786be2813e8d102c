"""Data quality checks as DataFrame transformations. They do not modify stored tables."""
