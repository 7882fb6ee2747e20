"""Operators that prepare text corpora for language-model training, and the jobs that run them.

Each module holds one operator: a function from DataFrame to DataFrame with its
own parameters. ``jobs`` applies them to the tables of a folder.
"""
