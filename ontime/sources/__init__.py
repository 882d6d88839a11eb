"""Reading and writing flight data: CSV, key/value text and stored tables."""
