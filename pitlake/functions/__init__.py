"""Column expressions. All are composed of Spark's built-in functions, so they run in the JVM."""
