"""DataFrame -> DataFrame transforms, one per business rule."""
