"""Jobs that build and refresh marts from the warehouse.

Each job reads a single snapshot of the warehouse in ``warehouse_dir`` and publishes to ``output_dir``,
which may be the same directory.
"""
