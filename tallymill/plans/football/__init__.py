"""Jobs that process saved responses from a football results API."""
