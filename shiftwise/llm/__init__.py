"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents (or conversations, or
token files); :mod:`shiftwise.llm.queries` applies them to whole tables.
"""
