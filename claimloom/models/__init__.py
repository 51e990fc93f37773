"""Predictive models. Each is trained on historical data, persisted, and evaluated on later, held-out rows."""
