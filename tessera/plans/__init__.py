"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the raw tables it needs
from ``data_dir`` and returns a DataFrame; jobs that keep durable results also write
them under the shared tables folder (see ``tessera.sources.store``)."""
