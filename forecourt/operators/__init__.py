"""DataFrame transformations shared by plans, jobs and streams."""
