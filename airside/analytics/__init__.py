"""Reports on traffic, punctuality, fleets and the route network."""
