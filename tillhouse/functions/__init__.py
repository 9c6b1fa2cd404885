"""Column expressions: parsing, formatting, exact money arithmetic and text keys."""
