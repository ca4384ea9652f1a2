"""Readers and writers for the supported input and output formats."""
