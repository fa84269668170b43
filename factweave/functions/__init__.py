"""Column functions: LIKE patterns, full-text lexemes, name normalisation, call shapes."""
