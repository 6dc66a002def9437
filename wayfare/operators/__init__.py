"""DataFrame to DataFrame building blocks of the load, export and report."""
