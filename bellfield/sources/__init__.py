"""Readers and writers for tables, point files, stored networks and job state."""
