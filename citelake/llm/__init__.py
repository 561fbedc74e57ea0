"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this subpackage. Unless documented otherwise, each operator reads the columns
``doc_id`` (an integer) and ``text``, ignores all others, and treats null text as an empty string.
"""
