"""Column expressions for dates, text, money, labels and seeded random values. All of them run in the JVM."""
