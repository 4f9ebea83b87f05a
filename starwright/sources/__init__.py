"""Reading raw files and databases, and storing tables."""
