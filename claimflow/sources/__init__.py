"""Table, CSV and model-registry sources and sinks."""
