"""Text-corpus preparation for training data: filtering, deduplication, encoding and formatting."""
