"""Log analytics across all machines."""
