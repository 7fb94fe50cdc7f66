"""Operators that prepare text for language-model training, each a ``DataFrame -> DataFrame`` function.

Nothing else in the library imports this subpackage.
"""
