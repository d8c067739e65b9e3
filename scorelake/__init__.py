"""Sports data on Spark: landed feeds to bronze, serving, staging, marts and models."""

from scorelake.lake import Lake
from scorelake.settings import Settings

__all__ = ["Lake", "Settings"]
