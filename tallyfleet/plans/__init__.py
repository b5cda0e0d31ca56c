"""Jobs that orchestrate reads, checks and commits to update the warehouse or write reports."""
