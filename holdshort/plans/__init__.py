"""Analyses and jobs, organised by domain.

Each subpackage contains DataFrame transformations, a ``queries`` module that runs them on a
data directory as ``query(spark, data_dir)``, and reference SQL implementations that the tests
compare the query results against.
"""
