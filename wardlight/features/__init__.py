"""Labels, model features, rules and the event ledger, derived from the care records."""
