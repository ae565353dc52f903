"""The silver layer: one typed, cleaned and enriched row per valid trip."""
