"""DataFrame-to-DataFrame building blocks of the load: validation, key
numbering, dimensions, facts, quality checks and chargeback matching."""
