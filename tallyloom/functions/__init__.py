"""Column expressions for cases that Spark's built-in functions do not cover directly."""
