"""Wide, audited dashboard tables and the recommendations derived from them."""
