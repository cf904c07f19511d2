"""The dashboard layer: sales, delivery, payment and customer views, and persisted data marts."""
