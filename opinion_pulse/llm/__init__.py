"""Preparing text for training language models: filtering, deduplication, scoring, tokenizing and search."""
