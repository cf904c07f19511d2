"""Delivery performance: lead times, late-rate alerts, root causes and delivery estimates."""
