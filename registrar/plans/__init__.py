"""End-to-end load plans that publish a new directory version atomically."""
