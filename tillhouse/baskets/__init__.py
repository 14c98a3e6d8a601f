"""Market basket analysis: find products that are bought together.

Functions in this package take `items`, a DataFrame with one row per `basket` and `product_id`.
Baskets of all sizes are included, and all results are exact.
"""
