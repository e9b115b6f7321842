"""DataFrame -> DataFrame building blocks. Each operator takes a DataFrame first,
column names as arguments, and composes with ``DataFrame.transform``."""
