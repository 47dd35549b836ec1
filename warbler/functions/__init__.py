"""Column expressions: tweet JSON and text splitting."""
