"""The claims pipeline as checkpointed streaming stages."""
