"""Reports on sales by region, demographics and time, and on data quality across the layers.

Each report takes DataFrames and returns a DataFrame. ``lines`` are rows of the silver invoice table,
``customers`` has one row per customer and ``versions`` is the SCD2 customer dimension.
"""
