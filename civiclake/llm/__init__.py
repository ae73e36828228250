"""Operators that turn a corpus of documents into training data for language models.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless noted
otherwise, null text is treated as an empty string, text is never truncated, and empty input
produces empty output. Extra columns may have any name: reports ignore them and filters pass them
through.
"""
