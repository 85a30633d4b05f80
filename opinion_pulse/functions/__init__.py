"""Column expressions built from native Spark functions, plus two Arrow UDFs for HTML."""
