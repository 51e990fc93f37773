"""The reporting warehouse: views, dashboard tables, spend and provider reports, and approximate aggregates."""
