"""DataFrame-to-DataFrame operators the reports are built from."""
