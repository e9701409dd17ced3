"""Jobs and reports over the lake's tables.

Each public function takes ``(spark, tables_dir)``: a session and the folder holding the
lake's Parquet tables (``raw_landings``, ``fetch_responses``, ``api_sources``,
``stations``, ``tagged_results``) and returns a DataFrame. Jobs that write first write
real files under a fresh run folder in the shared checkpoint folder, and return what
they read back.
"""
