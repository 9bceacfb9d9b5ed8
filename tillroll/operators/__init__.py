"""DataFrame -> DataFrame operators: cleaning, merging, resolving, reporting."""
