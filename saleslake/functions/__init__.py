"""Column expressions for parsing, money, dates and paths. All are evaluated in the JVM."""
