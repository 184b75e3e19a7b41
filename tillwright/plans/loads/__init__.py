"""Jobs that clean the source exports and load them into the warehouse."""
