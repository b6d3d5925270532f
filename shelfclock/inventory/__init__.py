"""Inventory analytics: stock mismatch, ledgers, batches, transfers and restock plans.

Each ``inventory_stock`` row is a restock event, not stock on hand. A "pair" is a
``(store_id, product_id)`` combination.
"""
