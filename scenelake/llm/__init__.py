"""Text corpus preparation for language model training: extraction, filtering, deduplication, scoring and packing.

Each operator documents its required input columns, usually `doc_id` and `text`. It selects those first,
so extra input columns never collide with its internal ones. Nothing else in the library depends on
this subpackage.
"""
