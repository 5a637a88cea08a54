"""corpus_refinery: curation of web-text corpora on Spark.

Raw crawl shards land in a bronze zone, their text is normalized, a quality gate sends each row to
silver or to a dead-letter table, small files are compacted, and per-domain gold profiles and drift
checks summarize the result. Everything is written as DataFrame plans so that Catalyst can prune,
push down and partially aggregate; no step collects a table to the driver.
"""

from corpus_refinery import schema

__all__ = ["schema"]
