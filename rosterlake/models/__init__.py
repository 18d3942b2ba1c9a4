"""Model training and scoring on warehouse data."""
