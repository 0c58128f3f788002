"""Data quality checks for every layer: source data, the effects of cleaning and serving tables."""
