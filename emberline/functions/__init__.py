"""Column expression helpers that take column names and compile to built-in Spark SQL."""
