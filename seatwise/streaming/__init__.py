"""Streaming forms of the merge and of input de-duplication."""
