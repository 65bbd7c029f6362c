"""quarry: business-event ingestion and analytics on Spark.

Raw JSON events flow bronze -> silver -> gold as DataFrame transforms that
serve batch reads and Structured Streaming alike:

* ``sources``   -- readers for the event topic, landed request bodies, the
  object archive, JSON-lines text and the keyed gold stores.
* ``functions`` -- column expressions: strict JSON decoding, field access,
  scoring and classification rules.
* ``operators`` -- DataFrame -> DataFrame steps: validation, enrichment,
  deduplication, upserts, rollups, reports and sinks.
* ``plans``     -- the jobs that chain operators over whole tables.
* ``streaming`` -- the same jobs as checkpointed, replay-safe streams.
"""

__version__ = "0.1.0"
