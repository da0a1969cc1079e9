"""slotwise: booking-capacity analytics on Spark DataFrames.

The package answers, for whole tables at once, the questions a shop that sells
capacity-limited service dates asks of its booking data: which dates can still
be booked, what each booking looks like enriched with its account, service,
slot and payments, which holds expired, which clients keep abandoning holds,
what the daily figures and work lists are, and whether the data obeys its
declared keys and rules.  Writes are expressed as functions from a snapshot and
a DataFrame of commands to new DataFrames plus a verdict per command.

Layout:
  sources/    typed table readers, schema conforming, snapshot ingest, sinks
  functions/  Column expressions (text checks, codes, labels, formatting)
  operators/  DataFrame operators (capacity, enrichment, reports, abuse,
              quality, table changes)
  plans/      runnable jobs: one function per query, taking (spark, tables_dir)
  streaming/  Structured Streaming forms of the stateful jobs
"""

from slotwise.policy import Policy, DEFAULT_POLICY

__all__ = ["Policy", "DEFAULT_POLICY"]
