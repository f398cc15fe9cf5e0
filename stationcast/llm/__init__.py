"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise, they preserve all
input rows and columns, and their output columns overwrite existing columns of the same name.
"""
