"""DataFrame-to-DataFrame transformations: general-purpose helpers and fleet analytics."""
