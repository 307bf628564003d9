"""Reports on a film-rental business: inventory, customers, rentals and payments."""
