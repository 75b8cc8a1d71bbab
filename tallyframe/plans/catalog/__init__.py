"""Product catalog change log, attributes, search and shopping carts."""
