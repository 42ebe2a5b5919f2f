"""Jobs: each builds one result as a DataFrame plan from the source tables."""
