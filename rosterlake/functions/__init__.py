"""Column expressions for ids, dates and text. All of them run inside the JVM."""
