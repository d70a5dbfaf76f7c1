"""Loyalty customers: cohorts, retention and audience sizes."""
