"""Text preprocessing for language model training: filtering, deduplication, formatting and packing.

Nothing else in the library depends on this subpackage. ``README.md`` in this directory describes
the operators, and ``queries`` applies each of them to a directory of tables.
"""
