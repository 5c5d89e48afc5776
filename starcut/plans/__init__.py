"""Named jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; parameters have
defaults so a job can run as is.
"""

DEFAULT_SEED = 42
