"""DataFrame transformations: the core reconciliation logic and the building blocks shared by the jobs."""
