"""DataFrame -> DataFrame building blocks of the comment pipeline."""
