"""Jobs that validate, convert and apply CSV files submitted through the upload form."""
