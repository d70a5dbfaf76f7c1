"""Market basket analysis: item affinity and promotional uplift."""
