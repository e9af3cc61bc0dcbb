"""Readers for the raw tables, delimited files, whole files and JDBC databases."""
