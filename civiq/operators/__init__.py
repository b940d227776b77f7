"""DataFrame -> DataFrame building blocks: cleaning, feed selections and audits,
keyed merges, distributed ordering, profiles, run records and payloads."""
