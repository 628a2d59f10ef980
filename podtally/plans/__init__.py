"""Predefined queries over a folder of tables, each a function of ``(spark, folder)``.

They show how the operators, reports and jobs fit together. A query that runs a job creates a new
output folder under ``spark.checkpoint.dir`` and returns what the job wrote there. To persist a
job's output, call the job directly with your own output folder.
"""
