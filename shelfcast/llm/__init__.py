"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Document operators preserve all input rows and columns and
add their output columns, overwriting any input column with the same name. ``queries`` applies
each operator to the tables in a data folder.
"""
