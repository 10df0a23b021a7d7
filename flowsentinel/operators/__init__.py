"""DataFrame operators: enrichment, filters, detectors, profiling and reports."""
