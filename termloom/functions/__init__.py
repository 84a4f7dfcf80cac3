"""Column expressions built entirely from native Spark functions that run in the JVM."""
