"""Column expressions composed of Spark built-in functions, so they all run inside the JVM."""
