"""Health and performance monitoring for the model servers and their front ends."""
