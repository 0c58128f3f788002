"""Incremental lake updates between full loads, and change history for games."""
