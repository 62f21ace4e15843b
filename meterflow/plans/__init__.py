"""Jobs over a folder of tables: one function per report or analysis, each
taking ``(spark, data_dir)`` and returning a DataFrame, plus the whole batch
jobs with command-line entry points (``python -m meterflow.plans.<job>``)."""
