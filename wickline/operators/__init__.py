"""DataFrame transformations that process many price series at once."""
