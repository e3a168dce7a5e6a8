"""DataFrame-to-DataFrame transformations. User-level and event-level rows are never collected to the driver."""
