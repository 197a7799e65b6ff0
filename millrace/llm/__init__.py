"""Text corpus preprocessing for language model training. See the README in this directory for an overview.

This subpackage uses the library's shared helpers, and nothing else in the library depends on it.
"""
