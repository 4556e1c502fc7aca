"""End-to-end batch jobs and reports built from the operators."""
