"""The full load: page responses to bronze, silver, gold and the serving folder."""
