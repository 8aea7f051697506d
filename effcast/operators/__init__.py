"""DataFrame-to-DataFrame operators, all keyed by job (or model, or trial)."""
