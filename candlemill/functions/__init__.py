"""Column expressions. Each one is built from Spark functions and runs in the JVM."""
