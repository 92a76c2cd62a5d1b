"""Writers: run tables partitioned by experiment, per-input sales CSV files."""
