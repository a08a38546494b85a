"""DataFrame transformations that clean, join and reshape the inputs without writing any tables."""
