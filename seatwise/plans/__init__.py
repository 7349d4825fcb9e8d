"""Year-over-year plans: the merge and its variants, quality checks, reports and their SQL statements."""
