"""DataFrame transformations that build the screen from facts."""
