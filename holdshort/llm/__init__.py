"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library imports this subpackage. Annotation operators preserve all input rows and
columns, and only overwrite a column if it has the same name as one of their documented outputs.
"""
