"""starcut: validate, subset, mask and generate related tables on Spark.

The package is organised by what a piece of code works on:

* ``starcut.functions`` -- Column -> Column expressions (keyed hashing, text
  clean-up, stock formats, surrogate-key digits).
* ``starcut.operators`` -- DataFrame -> DataFrame operators (layouts and
  validation, sampling, subsetting, masking, profiling, generation).
* ``starcut.sources`` -- readers and writers (tables, text, CSV, JSON, JDBC,
  the keyed member table).
* ``starcut.streaming`` -- Structured Streaming jobs over member messages.
* ``starcut.plans`` -- named end-to-end jobs that take a folder of tables.
"""

__version__ = "0.1.0"
