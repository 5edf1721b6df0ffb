"""Bronze, silver and gold layer transformations, shared by batch and streaming jobs."""
