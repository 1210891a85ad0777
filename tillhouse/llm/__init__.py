"""Operators that turn raw text into LLM training data. Nothing else in the library depends on them.

Unless documented otherwise, null text is treated as an empty string, duplicate rows are each processed, and empty
input gives empty output. Other columns pass through, but an output column overwrites any column of the same name.
"""
