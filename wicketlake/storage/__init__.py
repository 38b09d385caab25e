"""Storage for job output: scratch space, catalog tables and tables with atomic commits."""
