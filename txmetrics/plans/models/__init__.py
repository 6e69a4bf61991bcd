"""Machine learning models for fraud detection and account behaviour."""
