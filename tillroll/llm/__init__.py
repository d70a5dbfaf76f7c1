"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Row-level operators append their columns to the input, replacing any column of the same name. Other
operators read only the columns they specify. Nothing else in the library depends on this package.
"""
