"""tidemark: incremental loading and analytics of a subscriber-service feed on Spark.

Two families of jobs live here:

* ingestion of broker messages (JSON payloads) into a log table partitioned by
  load month and day, as drain-and-stop or always-on Structured Streaming runs;
* backfill of a monthly (or daily) client table from versioned client snapshots,
  loading only the periods the target still lacks.

Around them sit reports over the raw messages, the ingested log and the
snapshot tables.  Everything is expressed with DataFrame / Spark SQL /
Structured Streaming operators so Catalyst plans the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
