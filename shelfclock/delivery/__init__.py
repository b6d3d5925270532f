"""Delivery SLA analytics: where, when and why orders arrive later than promised."""
