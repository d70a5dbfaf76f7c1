"""Read the source tables and CSV extracts, and publish result tables."""
