"""Operators for preparing text corpora: mixing, filtering, de-duplication, tokenizing, packing and archive audits."""
