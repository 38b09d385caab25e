"""Multi-step pipelines: the build, the incremental merge and the end-to-end refresh."""
