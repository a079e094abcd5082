"""Text corpus preparation for language-model training: filtering, mixing, formatting, sharding.

This subpackage uses the library's shared helpers; nothing else in the library depends on it.

Operators that add columns preserve all input rows and columns, regardless of column names.
An input column is replaced only if an added column has the same name.
"""
