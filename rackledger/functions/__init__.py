"""Column expressions for names, numbers, dates and payloads. All of them run inside the JVM."""
