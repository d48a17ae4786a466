"""The jobs, one module per domain.

Each job is a function ``(spark, tables_folder, **parameters) -> DataFrame``
that reads the tables it needs from ``tables_folder`` and returns its result
lazily; jobs that write side outputs name them with an ``output`` parameter.
The ``*_SQL`` constants beside the jobs state the same results in DuckDB SQL
and are used by the tests.
"""
