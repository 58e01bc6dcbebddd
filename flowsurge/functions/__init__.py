"""Column expressions that use only built-in Spark functions and ignore the session time zone."""
