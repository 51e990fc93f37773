"""Operators that turn a corpus of documents into training data for language models.

They take a DataFrame with a ``text`` column and, where documents refer to each other, an integer ``doc_id``.
Unless documented otherwise, words are delimited by ASCII whitespace.
"""
