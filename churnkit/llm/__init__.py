"""Preparation of text corpora for training language models.

Every module holds one operator that works on DataFrames of any size, and a
job that applies it to a stored table. Nothing else in the package imports
this subpackage.
"""
