"""Operators that prepare a text corpus for training a language model.

Operators read documents from the ``doc_id`` and ``text`` columns and treat null text as empty.
Each one either adds columns to its input, replacing any of the same name, or returns new rows and
ignores the columns that it does not read. Empty input produces empty output.

The rest of the library does not depend on this package.
"""
