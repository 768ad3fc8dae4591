"""End-to-end jobs: each takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` with declared schemas and returns its result DataFrame.
Jobs that persist tables write them under the session's shared work folder
(``spark.checkpoint.dir``)."""
