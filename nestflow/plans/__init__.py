"""End-to-end jobs. Each module holds pure transforms over DataFrames and ``run_*`` functions
that read a folder of Parquet tables, run the job and return its result."""
