"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents or vectors;
``tables`` applies them to a folder of stored tables.  Nothing outside this
package depends on it.
"""
