"""DataFrame transformations. They do not load input data or write reports."""
