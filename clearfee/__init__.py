"""clearfee: card clearing and interchange-fee pricing on Apache Spark.

Landed fixed-width clearing files are decoded, assembled into draft, single
message and settlement records, typed by a data-driven field layout, enriched
from effective-dated account ranges and master data, matched against the fee
rule sheet (first matching rule wins) and priced across currencies.  Every
step is a DataFrame-to-DataFrame function, so one Spark job handles any number
of clients, files and processing dates.
"""

__all__ = ["session"]
