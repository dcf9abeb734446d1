"""Readers, writers and lake-zone layouts."""
