"""Point-in-time correct feature retrieval for loan decisions and labels."""
