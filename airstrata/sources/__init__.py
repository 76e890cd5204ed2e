"""Sources: stored tables, readings-API replies, the CSV landing area, the live API."""
