"""Column expressions. UDFs are used only where Spark has no built-in: HTML, PNG and Unicode normalization."""
