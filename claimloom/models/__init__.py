"""Models trained on historical claims and deliveries."""
