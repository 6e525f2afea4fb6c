"""The scoring jobs and reports, composed from the operators."""
