"""Store-level A/B experiments: variant assignments and treatment effects on sales."""
