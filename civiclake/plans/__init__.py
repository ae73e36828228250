"""Spark jobs that process data on deputies and their alignment with the government.

Each job takes ``(spark, data_dir)``, reads the tables defined in ``inputs`` from that directory
and returns a DataFrame. Jobs that write output also accept ``lake_dir``; if it is omitted, they
use a new lake in the cluster's shared scratch space.

Each package's ``expected_sql`` module contains independent reference queries in plain DuckDB SQL,
which the tests compare with the job results.
"""
