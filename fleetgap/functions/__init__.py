"""Column expressions: key cleaning and the text-normalization rules."""
