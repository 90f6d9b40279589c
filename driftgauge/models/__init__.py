"""MLlib snow depth models and validation utilities."""
