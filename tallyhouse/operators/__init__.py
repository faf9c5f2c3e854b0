"""Generic DataFrame transformations, independent of the wholesaler's schema.

Each is designed for skewed data, where one key holds a large share of all rows. Helper columns are prefixed with an
underscore, so input columns should not be.
"""
