"""starmart: Spark jobs for a retail sales star schema.

Layout:

* ``schemas`` - declared types of every table;
* ``functions`` - column expressions (date keys, exact money, object keys);
* ``sources`` / ``sinks`` - reading tables, the raw zone and the sales
  service; writing the fact, daily landings and dimension snapshots;
* ``operators`` - DataFrame-to-DataFrame steps: current lines, order dedup,
  curation, landed-body parsing, notices, calendar, quality, reports;
* ``streaming`` - Structured Streaming jobs;
* ``plans`` - one query per question, taking ``(spark, data_dir)``;
* ``cli`` - ``python -m starmart QUERY DATA_DIR``.
"""
