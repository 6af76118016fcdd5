"""Predefined queries on a catalogue directory, each a function of ``(spark, data_dir)``.

``data_dir`` holds the tables of :data:`colophon.schemas.CATALOGUE` as ``<name>.parquet``. A query
that runs a job writes the job's output to a new directory under ``spark.checkpoint.dir``.

Queries that can be expressed in plain SQL have an accompanying ``<QUERY>_SQL`` constant, an
unoptimized reference implementation in DuckDB's dialect. The tests compare each query against it.
"""
