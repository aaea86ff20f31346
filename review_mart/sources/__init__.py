"""Reading staging extracts and storing the mart."""
