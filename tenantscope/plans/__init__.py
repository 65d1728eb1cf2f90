"""Jobs and reports over a folder of governance tables.

Each public function takes ``(spark, source_dir)`` where ``source_dir`` holds
``activity_log.parquet``, ``scan_files.parquet``, ``workspace_listing.parquet``,
``connection_inventory.parquet`` and ``tenant_settings.parquet``, and returns a
DataFrame. Jobs that write tables put them in a fresh run folder under the
shared state folder (see :func:`tenantscope.session.state_root`) and return the
rows as published.
"""
