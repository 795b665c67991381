"""Operators that prepare text for language-model training, and the named jobs over a documents table.

Nothing else in the library imports this subpackage. `jobs` holds the named jobs; every other module
holds one operator, or a helper that several of them share.
"""
