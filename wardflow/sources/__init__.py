"""Input schemas and readers for the raw survey, roster and billing tables."""
