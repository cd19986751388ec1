"""Text preprocessing for LLM training: filtering, deduplication, decontamination, tokenization and sharding.

The rest of the library doesn't depend on this package.
"""
