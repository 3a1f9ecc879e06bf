"""Operators that turn a corpus of documents into training data: filters, deduplication,
decontamination, mixing and sharding. Nothing outside this package imports it."""
