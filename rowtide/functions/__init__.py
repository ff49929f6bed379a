"""Spark SQL expression builders. Each takes column names or SQL snippets and returns a SQL snippet."""
