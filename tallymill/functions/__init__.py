"""Column expressions for text, lists, dates and numbers. All of them run inside the JVM."""
