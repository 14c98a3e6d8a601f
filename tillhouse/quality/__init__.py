"""Data quality checks, cleansing for the star schema, and rejected-row reporting."""
