"""lodestar: batch data-mining jobs written as composable Spark DataFrame operators.

Families:

* text counting (tokenizing, stop-word-filtered word counts, top-k, sketches),
* filtered averages and joins (temperature readings, books and authors),
* graph analytics on edge lists (degree distributions, reachability, cascades),
* multinomial Naive Bayes text classification (training, scoring, evaluation),

plus readers and writers for the delimited text formats these jobs exchange.

Sub-packages: ``functions`` (column expressions), ``sources`` (readers and
writers), ``operators`` (DataFrame -> DataFrame building blocks), ``plans``
(end-to-end jobs over a folder of tables) and ``streaming`` (incremental
versions of the jobs on Structured Streaming).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
