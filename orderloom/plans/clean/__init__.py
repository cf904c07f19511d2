"""The clean layer: transforms, constraint checks and a rebuild gated on validation."""
