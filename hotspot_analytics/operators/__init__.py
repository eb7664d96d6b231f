"""DataFrame-to-DataFrame operators: parsing, entities, lookups and reports."""
