"""Extractors that parse a DataFrame of raw files into typed records.

An extractor takes rows with a binary ``content`` column and returns one row per receipt, report
or statement line, preserving the file's other columns. Extractors never shuffle, so they work for
lake and mail sources in both batch and streaming jobs. Records that cannot be loaded stay in the
result with the ``reject`` column set.
"""
