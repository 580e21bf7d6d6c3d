"""Operators that prepare text corpora for language-model training.

Each operator takes DataFrames and the names of the columns to read, and defines its own output schema. Other input
columns are ignored, so they cannot cause name collisions. Nothing else in the package depends on this subpackage.
"""
