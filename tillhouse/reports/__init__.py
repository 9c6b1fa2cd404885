"""Reports on products, prices, retailers and markets, computed from the star schema."""
