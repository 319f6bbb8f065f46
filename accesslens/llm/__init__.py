"""Operators that prepare a text corpus for training language models.

Every module holds one operator as a function of DataFrames; ``queries``
applies each of them, with production settings, to a folder of stored tables.
"""
