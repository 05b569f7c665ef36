"""moodring: a PySpark engine for composite market-sentiment indices.

The library turns landed market, on-chain, search-interest and social feeds
into aligned daily proxies per panel (an independent market, sector or
tenant) and reduces them to one sentiment index with a two-stage principal
component analysis after Baker and Wurgler (2006).  Every step is a
DataFrame transformation keyed by panel, so one job serves many panels.

Layout:
  functions/  column expressions (NaN handling, epochs, JSON and text checks)
  sources/    table readers, feed decoders and snapshot sinks
  operators/  reusable DataFrame operators (precedence, windows, factor model)
  plans/      composite computations (series, panel, index, snapshots, audits)
  streaming/  Structured Streaming ingest of landed rows and payloads
  jobs/       runnable jobs taking (spark, data_root)
"""

DEFAULT_KEYS = ("panel",)
