"""Batch and streaming analytics over a storage inventory, on Spark.

The inventory is a fleet of stored files, disks and RAM modules, with the
placements of files on disks and the attachments of RAM modules to disks.
Every query answers for the whole fleet in one Spark job, and every write
applies a whole log of requests at once, with the outcome each request would
get if the requests were applied one at a time in arrival order.
"""

from stowage.inventory import Inventory

__all__ = ["Inventory"]
