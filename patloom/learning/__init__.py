"""Models that impute missing data, each evaluated on held-out rows."""
