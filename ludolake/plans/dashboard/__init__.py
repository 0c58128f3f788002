"""Dashboard datasets for one filter setting, saved settings or all filter combinations."""
