"""Daily price bars: one row per symbol and trading day."""
