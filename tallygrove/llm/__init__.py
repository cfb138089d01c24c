"""Text corpus preparation for language-model training: filtering, deduplication, archives and tokenisation.

Each module implements one DataFrame operator, and `jobs` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
