"""Reading landed data and writing stored tables."""
