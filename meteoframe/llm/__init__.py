"""Preparing text corpora for language-model training: cleaning, mixing, formatting, packing and scoring."""
