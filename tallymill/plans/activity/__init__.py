"""Jobs that process the shop's user activity log."""
