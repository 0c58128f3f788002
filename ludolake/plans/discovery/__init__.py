"""Discover relationships across records: duplicates, franchises, similar games and tag themes."""
