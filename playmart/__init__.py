"""A PySpark analytics warehouse for a music app."""

from playmart.plans.loading import Delivery, Load
from playmart.session import start_session
from playmart.sources.snapshot import Snapshot
from playmart.storage.warehouse import Warehouse

__all__ = ["Delivery", "Load", "Snapshot", "Warehouse", "start_session"]
