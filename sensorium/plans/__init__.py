"""Named jobs: functions of (spark, folder) that read the Parquet tables in folder and return a DataFrame."""
