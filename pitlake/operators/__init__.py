"""Generic DataFrame operators. They take column names and contain no racing-specific logic."""
