"""Raw layer ingestion from extracts, till messages, purchase files and synthetic data."""
