"""DataFrame -> DataFrame building blocks of the network's statistics."""
