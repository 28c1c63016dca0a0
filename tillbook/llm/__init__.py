"""Operators that prepare text corpora for training language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` column and a
``text`` column, and handles edge cases as follows:

* Other columns are ignored regardless of name; filters pass them through unchanged.
* Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
* Every row gets its own result, including duplicate rows and rows with a null id.
* Texts are never truncated, and empty input produces empty output.

Nothing else in Tillbook imports this package.
"""
