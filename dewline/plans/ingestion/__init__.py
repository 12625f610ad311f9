"""Loading, ingesting and upserting into a store."""
