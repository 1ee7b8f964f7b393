"""Reports on the Gold layer for finance, marketing, purchasing and the stores.

Each report is a function of Gold or Silver tables, so it runs the same on the persisted layers and
on a `Warehouse` over raw extracts. Facts are aggregated first, so window functions run over
partitions bounded by the calendar or the category hierarchy, never over the fact tables themselves.
"""
