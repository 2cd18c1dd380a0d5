"""DataFrame building blocks: the layer transformations and their skew-safe helpers."""
