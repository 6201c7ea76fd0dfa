"""The pipeline's models, reports, data tests and the jobs that run them."""
