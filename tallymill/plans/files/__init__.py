"""Jobs that process landed CSV files with arbitrary schemas."""
