"""DataFrame transformations shared by the reports and jobs."""
