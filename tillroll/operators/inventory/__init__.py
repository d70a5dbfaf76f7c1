"""Stock-outs, inferred from days on which a store did not sell an item."""
