"""In-depth catalogue analyses beyond those shown on the dashboard."""
