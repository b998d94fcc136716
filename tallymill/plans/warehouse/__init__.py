"""The movie warehouse: a star schema with four dimensions, a bridge table and a fact table."""
