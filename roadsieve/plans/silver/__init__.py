"""Jobs that build and maintain the Silver layer and its quarantine."""
