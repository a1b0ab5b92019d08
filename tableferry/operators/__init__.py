"""DataFrame-to-DataFrame transformations over migration records and migrated tables."""
