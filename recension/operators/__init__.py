"""DataFrame-to-DataFrame transformations. Writing the results is left to `recension.jobs`."""
