"""Load CSV exports and crawls into typed warehouse tables."""
