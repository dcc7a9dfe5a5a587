"""Operators that prepare a corpus for training language models.

Text operators read the `doc_id` and `text` columns; vector operators read `vec_id` and `embedding`.
All other columns are ignored, regardless of name. Nothing else in the library imports this
package.
"""
