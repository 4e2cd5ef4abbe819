"""Street jobs: loading, merging and name analysis."""
