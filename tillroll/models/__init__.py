"""Models trained on curated sales. Models that take a cutoff never train on data after it."""
