"""House listings: feature vectors, price models, distributions and nearest-site search."""
