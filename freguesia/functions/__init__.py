"""Column expressions, plus two small Python helpers that have no Spark built-in equivalent."""
