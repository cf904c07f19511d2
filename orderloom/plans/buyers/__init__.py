"""Buyer analytics: repeat rate, cohorts, nudges, cross-sell and experiments."""
