"""Jobs that prepare text for training language models.

Each operator is a module with a general function over a DataFrame of
documents and a job of ``(spark, tables_dir)`` that runs it over a whole
table. Numeric work inside tasks is done on Arrow buffers with numpy;
Spark partitions, shuffles and joins.
"""
