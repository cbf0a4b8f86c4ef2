"""Preparation of training text: sharding, deduplication, filtering, mixing and packing of documents."""
