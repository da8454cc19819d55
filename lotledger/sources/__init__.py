"""Readers for tables, CSV files, landing folders, uploads, feed files and registry pages."""
