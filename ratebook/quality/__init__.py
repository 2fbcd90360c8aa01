"""Data quality checks for published files and the data loaded from them."""
