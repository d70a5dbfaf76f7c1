"""POS feed monitoring: completeness, latency and intraday sales."""
