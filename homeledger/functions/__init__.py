"""Column expressions that use only Spark's built-in functions and never fail on malformed values."""
