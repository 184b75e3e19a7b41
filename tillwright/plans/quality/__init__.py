"""Data quality jobs that profile the source exports and check product, vendor and key consistency across them."""
