"""Jobs built from the operators. Each has a function of (spark, tables_dir)
returning a lazy DataFrame, and, where a result can be stated in SQL, an
equivalent DuckDB statement beside it."""
