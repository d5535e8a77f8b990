"""Preparing text collections for language-model training: cleaning, removing copies, mixing, tokenizing, packing."""
