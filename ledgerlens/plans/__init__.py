"""Reports, checks and load jobs composed from the operators."""
