"""Warehouse layers: transformations from landing files to gold, and access control."""
