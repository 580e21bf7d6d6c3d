"""Spark ML stages that work with Pipeline, CrossValidator, save and load."""
