"""Analytics, bulk data jobs and rule-based decisions for a multi-channel retailer, on Spark."""

from tillcraft.errors import CheckFailed, Refused
from tillcraft.sources.workspace import Workspace
from tillcraft.sources.world import World

__all__ = ["CheckFailed", "Refused", "Workspace", "World"]
