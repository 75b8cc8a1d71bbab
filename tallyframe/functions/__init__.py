"""Column expressions: line revenue, first-match threshold rules, exact ratios,
UTC calendar parts, raw-field parsing and human-readable formatting."""
