"""Data-quality checks on unfiltered tables, including all statuses, amounts and duplicates."""
