"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface; ``queries`` applies
them to the document and page tables of a folder.  Nothing else in the library
imports this subpackage.
"""
