"""DataFrame -> DataFrame transforms, the same for batch tables and streams."""
