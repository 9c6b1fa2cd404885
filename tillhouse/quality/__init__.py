"""Data quality checks for the feed before loading and for the warehouse after loading."""
