"""Entry points for every table and job, each taking a session and a raw data directory and using default settings.

Queries that write output use a new directory under `spark.checkpoint.dir`. Each `<name>_sql` module
is a plain DuckDB SQL reference implementation of module `<name>`, which the tests compare against.
"""
