"""Distributed operators that take DataFrames and settings and do not depend on table names."""
