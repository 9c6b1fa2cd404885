"""Statistical models fitted to the sales facts."""
