"""Succinct indexes that each task builds over a local block of rows and queries in bulk."""
