"""Multi-step plans: session features, diagnostics, models and whole jobs."""
