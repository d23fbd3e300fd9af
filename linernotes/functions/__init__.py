"""Column expressions over text, ratings, keys and vectors. All run in the JVM."""
