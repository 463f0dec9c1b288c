"""Operators that preprocess a text corpus for language model training.

They take DataFrames with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as an empty string, and long texts are never truncated;
- empty input produces an empty result;
- other columns are never read, so their names can't collide with an operator's internal columns.

`queries` applies each operator to the tables in a data directory. Nothing else in the library imports this package.
"""
