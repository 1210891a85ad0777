"""PySpark jobs for a retail warehouse: load landing files into bronze, silver and gold layers and build reports."""
