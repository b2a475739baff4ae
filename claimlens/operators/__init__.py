"""DataFrame -> DataFrame building blocks of the claims jobs."""
