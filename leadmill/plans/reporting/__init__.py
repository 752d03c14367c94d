"""Daily sales facts and the manager scorecards derived from them."""
