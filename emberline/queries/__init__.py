"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

The folder holds one Parquet table per input, named as in :mod:`emberline.queries.inputs`. Queries
that write output use a new folder under ``spark.checkpoint.dir`` and return the data read back from
it. Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, used as a test reference.
"""
