"""End-to-end jobs that read inputs, compose operators and write results."""
