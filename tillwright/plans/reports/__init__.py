"""Sales, purchase and inventory reports by period, store, vendor, product and classification."""
