"""Models that explain or predict late deliveries and negative reviews."""
