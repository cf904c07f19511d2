"""Purchase-time predictions: late risk, arrival window, repeat purchase and next category."""
