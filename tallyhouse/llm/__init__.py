"""Training data preparation for language models: filtering, deduplication, tokenisation, packing and sharding."""
