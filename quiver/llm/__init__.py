"""Corpus preparation for language-model training: one module per operator, jobs in ``jobs``.

Operators take and return DataFrames. Text tables have ``doc_id`` and ``text``; any further
columns are ignored unless an operator's docstring names them.
"""
