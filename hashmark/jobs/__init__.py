"""Jobs that write data: landing, silver and gold refreshes, incremental updates and weekly reports.

Each job takes its source and destination as arguments. A companion query function takes
``(spark, location)``, runs the job in a new scratch directory and returns its output.
"""
