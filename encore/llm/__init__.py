"""Operators that prepare text, conversations, pages and vectors for training language models.

Each module holds one operator on DataFrames; ``jobs`` holds the jobs that
read a folder of tables and apply an operator to a whole table.
"""
