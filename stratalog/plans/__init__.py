"""Jobs and reports of the pipeline."""
