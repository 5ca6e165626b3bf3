"""DataFrame transformations that build the star schema and the customer analytics tables."""
