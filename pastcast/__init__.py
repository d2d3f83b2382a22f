"""pastcast: similarity search over keyed price series on Apache Spark.

For every symbol the latest few bars (the *query*) are compared with every
window of the same length in the symbol's own history.  Windows and query are
min-max scaled, scored by Pearson correlation, and the best window is reported
bar by bar beside the present.  The same plan runs in batch over stored bars
and per micro-batch over a stream of snapshot messages.

Subpackages
-----------
functions   column expressions (scaling, truncation, correlation, labels)
sources     readers and writers: parquet tables, wide JSON history, snapshot
            messages, name records, the CSV report
operators   DataFrame-to-DataFrame building blocks (bars, windows, queries,
            search, report, matrix, analysis, clustering, classification)
plans       named jobs: each takes (spark, data_dir) and returns a DataFrame
streaming   Structured Streaming jobs built from the same operators
"""

M_DEFAULT = 59
N_DEFAULT = 629
BATCH_SECONDS = 300
