"""Column expressions shared by the operators: exact decimals, labels, metric dialects, JSON maps."""
