"""Generic relational operators: merges, anti joins, whole-row matching, de-duplication."""
