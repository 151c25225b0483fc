"""The pipeline's models, reports, checks and jobs, composed from operators."""
