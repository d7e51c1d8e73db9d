"""Graph jobs: article identity resolution, story clustering and entity co-occurrence."""
