"""Operators that prepare text for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them
to whole tables. Nothing outside this package imports it.
"""
