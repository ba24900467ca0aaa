"""Text corpus preparation for LLM training: filtering, deduplication, scoring, mixing and packing."""
