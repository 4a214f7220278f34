"""Preparation of language-model training text: filtering, duplicates, decontamination, search, packing and sharding."""
