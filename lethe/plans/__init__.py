"""Rule catalog and the jobs that chain the operators into a retention round."""
