"""Geographic analysis: zip prefix coordinates, city aliases and delivery zones."""
