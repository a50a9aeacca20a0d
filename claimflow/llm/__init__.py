"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface, and a thin query that
applies it to the stored tables with production parameters.
"""
