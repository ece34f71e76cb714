"""Column expressions built only from Spark's built-in functions, so they run
inside whole-stage code generation."""
