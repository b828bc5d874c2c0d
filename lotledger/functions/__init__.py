"""Column expressions for ids, lot types, money, dates and CSV fields. All run in the JVM."""
