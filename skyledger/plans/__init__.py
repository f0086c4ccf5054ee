"""Request planning for collectors and reconciliation of plans against landed responses."""
