"""Text corpus preprocessing for language model training.

Operators take DataFrames. Documents require the columns ``doc_id`` and ``text``; both are nullable, and duplicate
rows are allowed. When an operator adds result columns, they overwrite input columns of the same name, and all other
columns pass through unchanged.

The rest of halfstar does not depend on this package.
"""
