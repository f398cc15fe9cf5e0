"""Column expressions that need no Python worker and are independent of the session time zone."""
