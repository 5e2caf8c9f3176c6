"""Ready-made jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet dataset per table (``tb_pedidos.parquet`` ...), runs one job of the
framework with its fixed parameters, and returns the result as a DataFrame.
Jobs that write tables write below ``spark.checkpoint.dir`` (see
:mod:`partwise.session`) under fresh names, and return the table read back.

Modules with a ``*_SQL`` constant next to a job give an independent statement
of the job's result in plain SQL over the input tables, used by the tests.
"""
