"""Operators that prepare a text corpus for training language models.

Nothing else in Wardflow imports this subpackage. Its operators share these conventions:

* Null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
* Operators that add columns preserve all rows and other columns, and overwrite any column with the same name.
* Operators that build a new table read only the columns they specify.
* Empty input produces an empty result with the usual schema.
"""
