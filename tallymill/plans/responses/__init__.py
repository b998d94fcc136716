"""Jobs that analyze saved API responses across all services."""
