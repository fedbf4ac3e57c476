"""linkflow: traffic-network analytics on Spark.

Turns road links, junctions, traffic counters and area polygons into a directed,
attributed road graph and estimates average daily traffic for every link in both
directions. Every operator takes and returns DataFrames; the heavy work runs as
Spark joins, aggregations, windows and iterative DataFrame jobs.

Subpackages
-----------
sources    readers and writers for the input tables, layers and snapshots
functions  column expressions (text, values, geometry)
operators  reusable relational, linear-reference, spatial, graph and model operators
plans      the domain queries and whole jobs built from the operators
streaming  incremental ingestion of count files with Structured Streaming
"""

__version__ = "0.1.0"
