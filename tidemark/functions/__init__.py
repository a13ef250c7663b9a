"""Column-level building blocks: payload parsing, text normalisation, dates."""
