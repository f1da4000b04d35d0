"""DataFrame transformations that implement the service's business logic and write no output."""
