"""Column expressions: cleaning, parsing, product keys, ratios and decision tables."""
