"""Funnel analyses of how leads move from inquiry to sale or loss."""
