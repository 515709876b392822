"""Flight reconstruction from position reports: movements, legs, routes and the route network."""
