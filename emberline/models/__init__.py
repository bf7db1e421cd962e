"""Training sets, MLlib models and out-of-time evaluation."""
