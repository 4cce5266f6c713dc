"""Preparation of text corpora for language-model training.

Operators take and return DataFrames; the job functions beside them take a
session and a folder of Parquet tables. Nothing else in the library imports
this subpackage.
"""
