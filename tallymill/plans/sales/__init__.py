"""Jobs that process retail sales line items."""
