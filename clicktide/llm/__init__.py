"""Operators for preparing language-model training data.

Each module holds one operator with its own interface; ``queries`` applies
every operator to whole tables of a data folder.  Nothing outside this package
imports it.
"""
