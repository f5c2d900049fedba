"""Table layout, table reads and appends, and landing-file reads."""
