"""DataFrame-to-DataFrame operators: staging, current state, dimensions, marts,
reports and data checks."""
