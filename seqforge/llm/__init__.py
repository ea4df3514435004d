"""Operators that turn crawled pages and documents into language-model training data.

Each module holds one operator with its own interface, and the report or job
that applies it to whole tables.  Nothing outside this package imports it.
"""
