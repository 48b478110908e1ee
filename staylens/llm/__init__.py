"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames and Columns.
``queries`` applies them to the tables ``documents``, ``labels``, ``benchmark``
and ``pages`` of one data folder.
"""
