"""Streaming jobs that update tables from bronze. Each job accepts any streaming DataFrame with the bronze schema."""
