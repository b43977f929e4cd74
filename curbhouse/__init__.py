"""A PySpark warehouse for a fleet of food trucks: loads, quality gates and reports."""

from curbhouse.session import build_session
from curbhouse.sources.folders import read_warehouse
from curbhouse.sources.store import Store
from curbhouse.warehouse import Warehouse

__all__ = ["Store", "Warehouse", "build_session", "read_warehouse"]
