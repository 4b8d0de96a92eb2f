"""DataFrame operators: versions, lookups, reports, data checks, clustering, sketches, merges."""
