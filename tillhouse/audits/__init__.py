"""Audits that identify the ids, amounts and columns behind failed data quality checks."""
