"""Column expressions for text fields in clinical records. All of them run in the JVM."""
