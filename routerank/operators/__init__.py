"""DataFrame -> DataFrame operators: counting, ranking, layout and data-quality profiles."""
