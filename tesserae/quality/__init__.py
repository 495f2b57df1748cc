"""Data-quality checks. Each returns (table_name, check_name, column_name, observed, passed)."""
