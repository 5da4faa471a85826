"""Text corpus preparation for language models: filtering, deduplication, scanning and packing."""
