"""DataFrame transformations that build the star schema: staging, dimensions, facts and marts."""
