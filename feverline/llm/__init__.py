"""Operators that prepare a text corpus for training language models.

A documents DataFrame has ``doc_id`` and ``text`` columns. Unless documented otherwise, each operator returns one row
per input row, treats null text as an empty string, passes null and duplicate ids through, ignores all other columns
regardless of name, and returns an empty result for empty input.
"""
