"""Where results go: catalog tables, partitioned folders and external databases."""
