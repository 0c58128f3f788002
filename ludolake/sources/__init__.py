"""Data sources and sinks: input tables, lake layers and shared scratch storage."""
