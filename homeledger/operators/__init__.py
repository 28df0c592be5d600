"""DataFrame transformations, independent of storage layout and composed by the jobs in ``plans``."""
