"""End-to-end pipelines that orchestrate steps from the other packages."""
