"""Operators that prepare text for training language models.

Each module holds one operator: a function from a DataFrame of texts to a
DataFrame of results.  Operators read only the columns they are told to
(an id and a text), so other columns of the input, whatever their names,
neither reach them nor clash with theirs.
"""
