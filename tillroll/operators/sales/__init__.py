"""Sales and margin reports by store, vendor and category."""
