"""End-to-end jobs. Each takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that store a
table write a fresh snapshot below the shared checkpoint folder and return it
read back."""
