"""Named queries that run the operators and jobs against a folder of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame; all other parameters are optional.
Queries that persist results write to ``output``, which defaults to a new folder in the cluster's
shared storage. External service calls are replayed from recordings in the input tables.

Queries that can be expressed in plain SQL have a DuckDB reference query alongside them, in a file
of the same name. The tests compare the two results.
"""
