"""ridelake: a Spark-native engine for taxi ride events.

Ride events arrive as JSON bodies, are validated in bulk, published to a ride topic,
archived raw as JSON Lines, parsed and cleaned into a date-partitioned fact table by
Structured Streaming, and rolled up once a day into completed rides and revenue per
driver, upserted into a reporting mart so that any day can be run again safely.

Layout:

- ``functions``: column expressions (decoding, JSON, dates, money).
- ``operators``: DataFrame -> DataFrame transforms (parsing, checks, validation,
  revenue, audits, merge).
- ``sources`` / ``sinks``: reading and writing tables, topics and the archive.
- ``streaming``: the long-running streaming jobs.
- ``plans``: named end-to-end queries over a folder of tables, one function each.
"""

__version__ = "0.1.0"
