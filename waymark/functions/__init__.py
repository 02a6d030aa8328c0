"""Column expressions for text, numbers, timezone-naive timestamps and geographic coordinates."""
