"""Column expressions that use only Spark built-ins and do not fail on malformed values in ANSI mode."""
