"""The analytical layer: the product and market marts, the daily summary and their views."""
