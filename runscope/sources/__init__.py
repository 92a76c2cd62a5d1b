"""Readers of the inputs: table folders, JSON result files, sales CSV files, report archives."""
