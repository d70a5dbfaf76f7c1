"""Idempotent batch jobs that compose operators and publish tables to a warehouse."""
