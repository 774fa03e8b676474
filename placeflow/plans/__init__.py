"""DataFrame transformations that define each output. Writing the results is handled by `jobs`."""
