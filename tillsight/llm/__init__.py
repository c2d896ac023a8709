"""Preparing text, vectors and web pages for training language models.

Every module holds one operator on DataFrames of any size; ``queries`` applies
them to the tables of a folder.  Nothing outside this package imports it.
"""
