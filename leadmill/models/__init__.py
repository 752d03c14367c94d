"""Models trained on historical leads and applied to new ones."""
