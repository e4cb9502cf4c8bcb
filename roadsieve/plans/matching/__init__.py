"""Entity resolution jobs that find duplicate records and spelling variants."""
