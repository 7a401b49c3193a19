"""Operators that prepare text for training language models: archive, clean, deduplicate, mix, tokenize."""
