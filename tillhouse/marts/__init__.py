"""The semantic layer: seven analytics tables (marts) aggregated from the star schema."""
