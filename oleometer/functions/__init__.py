"""Column expressions. All use Spark built-in functions and accept a Column or a column name."""
