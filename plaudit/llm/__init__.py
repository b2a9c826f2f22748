"""Operators that turn raw documents into training data for language models.

Each operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns may
have any name and contain nulls: they are never read, but are overwritten if their name collides
with an output column. Empty input produces empty output. Each operator documents how it handles
nulls and duplicate rows.

Nothing else in the library depends on this package.
"""
