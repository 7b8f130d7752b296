"""Jobs that bind the input tables under one folder to the operators.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns the result DataFrame. Where a job's result can be
stated in plain SQL, the SQL sits beside it as a constant, written for
DuckDB over views named after the tables; the tests compare the two.
"""
