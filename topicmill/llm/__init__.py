"""Preparing text corpora for training language models: cleaning, scoring, deduplication, mixing and tokenising."""
