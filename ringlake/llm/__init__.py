"""Text preprocessing for language models: filtering, deduplication, search, tokenization and packing."""
