"""DataFrame transformations, from comment preprocessing to sentiment reports."""
