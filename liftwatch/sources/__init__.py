"""Readers that load tables, JSON Lines exports and external databases into declared schemas."""
