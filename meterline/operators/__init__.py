"""DataFrame transformations: each takes a DataFrame and returns one."""
