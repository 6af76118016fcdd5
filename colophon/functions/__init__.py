"""Column expressions for names, identifiers and scores. All of them run in the JVM."""
