"""Jobs and reports, each a function of ``(spark, data_dir)``, where ``data_dir`` contains the lake's input tables.

Jobs that write use a new scratch folder and return the stored output. Jobs that read files first write the
``landing_objects`` or ``staged_lines`` table out as a working copy of the folder it describes. The ``.sql`` file named
after a query is an independent DuckDB reference implementation, and the tests compare the two results.
"""
