"""Operators that prepare text corpora for language-model training.

Each module holds one operator: DataFrame in, DataFrame out. ``queries``
applies them to the stored tables of a folder.
"""
