"""Serving layer for the owner dashboard, the vendor portal and the management report."""
