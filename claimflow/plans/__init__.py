"""The claims pipeline as batch plans."""
