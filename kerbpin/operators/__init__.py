"""DataFrame transformations. Path handling and printing are left to the jobs in ``plans``."""
