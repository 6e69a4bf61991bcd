"""Graph analysis of the payment network."""
