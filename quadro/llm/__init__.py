"""Operators for preparing text corpora at scale, and the queries that apply them to a table of documents."""
