"""The parcel carrier's warehouse, built with tablewright.

Each public job takes ``(spark, data_dir)``: ``data_dir`` is a folder of
``<table>.parquet`` inputs (``shipment_batches``, ``member_extracts``,
``accounts``, ``rate_card_files``, ``column_rules``, ``events``). Jobs that
store tables create a fresh database under the session's state folder
(``spark.checkpoint.dir``), so runs never see each other's tables.
"""
