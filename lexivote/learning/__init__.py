"""Models trained on page vectors: clustering, latent components, topics and linear classifiers."""
