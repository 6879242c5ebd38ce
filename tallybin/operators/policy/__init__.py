"""Derive safety stock, reorder points and the purchasing queue from forecasts."""
