"""Jobs that load source deliveries into the warehouse.

Each job reads the sources from ``input_dir`` and publishes to ``output_dir``. It builds on the existing
warehouse tables in ``output_dir``, falling back to ``input_dir`` for any that do not exist there yet.
"""
