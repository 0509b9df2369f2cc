"""DataFrame operators: record assembly, layout typing, enrichment and pricing."""
