"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface. Row-wise
operators return the input row packed in a struct column ``doc`` beside their
own columns, so extra input columns never clash with theirs;
``queries`` holds the jobs over the stored tables.
"""
