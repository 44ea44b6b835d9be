"""Readers and writers for Parquet tables and the three text file formats."""
