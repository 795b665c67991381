"""Column expressions built from Spark's built-in functions (JVM-side, no Python per row)."""
