"""Named jobs. Each takes a SparkSession and a directory of input tables, or a warehouse, and returns a DataFrame.

Jobs that write tables take an optional ``warehouse`` and return the data they wrote; the default is
an empty scratch warehouse. Each module has a companion ``<module>_sql`` with equivalent queries in
plain DuckDB SQL, which the tests use as the reference implementation.
"""
