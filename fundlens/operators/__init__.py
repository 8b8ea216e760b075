"""Feature operators: pure DataFrame → DataFrame functions taking dates explicitly."""
