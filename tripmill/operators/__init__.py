"""DataFrame transformations shared by the reports, jobs, streams and models."""
