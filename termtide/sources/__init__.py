"""Readers for mail and corpora, and storage for corpora and models.

Every store writes plain Parquet to named subdirectories of its base path and assumes a single
writer. Replacing a result overwrites only its subdirectory, never the base path itself.
"""
