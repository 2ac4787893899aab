"""Operators that prepare text and embedding corpora for training language models.

Each module holds one operator as functions on DataFrames; ``queries`` applies
them to whole tables of a folder. Texts are processed whole. Large intermediate
tables are written to the cluster's shared folder, so a lost executor costs only
its own tasks.
"""
