"""Operators that turn raw documents into training data for language models.

Nothing else in the library depends on them. ``jobs`` applies them to a data directory.
"""
