"""Models trained on viewer ratings."""
