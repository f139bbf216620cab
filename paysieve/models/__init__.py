"""Models that are fitted on training data and then applied to new data."""
