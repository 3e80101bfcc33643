"""Readers that load archive tables, landing folders and image files into DataFrames."""
