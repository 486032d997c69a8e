"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a `text` column, preserve its other columns and append their output
columns, overwriting any of the same name. Nothing else in the library imports this package.
"""
