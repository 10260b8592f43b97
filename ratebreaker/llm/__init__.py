"""Training data preparation for language models: cleaning, deduplication, mixing and packing.

Nothing else in the library depends on this package. Its README lists the operators.
"""
