"""Standard data quality checks for the source tables of all domains."""
