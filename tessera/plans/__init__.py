"""Worked pipelines: healthcare warehouse, social posts, game logs, retail and order-entry lookups."""
