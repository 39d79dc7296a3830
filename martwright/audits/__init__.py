"""Read-only audits of the sources, the warehouse, and the changes a load would make.

Audits that compare sources with the warehouse read the sources from ``input_dir`` and the warehouse from
``warehouse_dir``, which defaults to ``input_dir``.
"""
