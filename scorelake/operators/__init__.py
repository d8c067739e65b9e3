"""Reusable DataFrame transformations, independent of catalogs and specific feeds."""
