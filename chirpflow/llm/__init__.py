"""Training-data preparation: language, duplicates, contamination, secrets, tokens."""
