"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

Nothing else in the library imports this package. See `README.md` in this directory for usage.
"""
