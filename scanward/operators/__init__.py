"""DataFrame-to-DataFrame transformations. Callers choose input locations and publish results."""
