"""Operators for preparing language-model training data, and the queries that apply them.

Every operator takes DataFrames and column names, reads only the columns it names (so extra
columns never matter), and treats a null text as an empty one unless it says otherwise.
"""
