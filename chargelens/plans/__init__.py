"""Built-in jobs and reports that run on a directory of tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that publish output also
take ``output_dir``, which defaults to a new directory in shared scratch storage. The ``*_sql``
modules define equivalent DuckDB queries, and the tests compare the results of the two.
"""
