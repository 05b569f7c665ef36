"""Runnable jobs.  Each takes ``(spark, root)``, reads the stored tables under
``root`` (``<root>/<table>.parquet``) and returns a DataFrame; jobs that
publish tables write under the session's shared folder and return what they
read back."""
