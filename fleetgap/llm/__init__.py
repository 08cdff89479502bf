"""Operators that prepare text corpora for language-model training.

Each module holds one operator of DataFrame in, DataFrame out; ``queries``
applies them to a folder of stored tables (documents, pages, benchmark,
labels).
"""
