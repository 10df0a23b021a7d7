"""flowsentinel: network-flow anomaly detection built on Spark DataFrames.

The package loads flow records against a fixed schema, profiles their
quality, derives time, traffic and port features, and runs threshold
detectors for port scans, floods (DDoS) and data exfiltration.  Every
operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so the same code runs on a laptop or on a cluster.

Layout:

* ``flowsentinel.sources``   - table readers, CSV line parsing, sinks
* ``flowsentinel.functions`` - column expressions (timestamp parsing, features)
* ``flowsentinel.operators`` - enrichment, detectors, profiling, reports, graphs
* ``flowsentinel.plans``     - composed jobs and the (spark, folder) query entry points
* ``flowsentinel.streaming`` - Structured Streaming variants of ingest and detection
"""

from flowsentinel.schema import FLOW_COLUMNS, FLOW_SCHEMA

__all__ = ["FLOW_COLUMNS", "FLOW_SCHEMA"]
