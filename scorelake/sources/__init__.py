"""Data sources: files and web responses in the landing zone, CSV seeds and pandas clients."""
