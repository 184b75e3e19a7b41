"""Text preprocessing for language-model training: language ID, deduplication, scans, data mixing and token files.

Operators take and return DataFrames. ``queries`` applies each of them to a folder of tables. Nothing else in the
library depends on this package.
"""
