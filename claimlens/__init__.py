"""claimlens: mortality features, cohort contrasts and code-set rules from
health-insurance claims, built on Spark DataFrames and ``pyspark.ml``.

Layout:

* ``claimlens.sources``   -- raw table layouts, typed loaders, text readers and writers
* ``claimlens.functions`` -- column expressions: dates, half-year periods, ICD-9 codes
* ``claimlens.operators`` -- DataFrame -> DataFrame building blocks
* ``claimlens.plans``     -- end-to-end jobs that read the raw tables of a folder
* ``claimlens.streaming`` -- incremental and streaming variants of the jobs
"""

__version__ = "0.1.0"
