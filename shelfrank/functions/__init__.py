"""Column expressions: text analysis, sparse vectors, labels, splits and CSV syntax."""
