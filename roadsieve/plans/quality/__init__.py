"""Data quality reports for records, deliveries and past runs."""
