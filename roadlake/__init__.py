"""roadlake: city telemetry from message topics to a Parquet lake and relational tables, on Spark.

``catalog`` declares the feeds, ``sources`` reads topics, tables and object
stores, ``functions`` holds payload column expressions, ``operators`` the
DataFrame operators, ``streaming`` the sinks and long-running jobs, and
``plans`` one function per job over a folder of tables.
"""
