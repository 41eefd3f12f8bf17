"""Stored tables and the runs that maintain them."""

from tablewright.plans.warehouse import Warehouse

__all__ = ["Warehouse"]
