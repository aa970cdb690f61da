"""User-facing reports built from the stored tables of multiple domains."""
