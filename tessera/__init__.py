"""tessera: Spark-native analytics for applied data-science workloads.

Five workloads, each a set of DataFrame-to-DataFrame operators plus whole
jobs built from them:

* click prediction (profiling, encoding, logistic models, evaluation),
* streaming post sentiment per topic concept,
* randomized giving-experiment analysis with robust inference,
* multi-label comment moderation models and their evaluation,
* fleet utilization rollups over node monitoring logs.

``tessera.operators`` holds the reusable operators, ``tessera.functions``
column expressions, ``tessera.sources`` readers and writers,
``tessera.plans`` the batch jobs and ``tessera.streaming`` the
Structured Streaming jobs.
"""

__version__ = "0.1.0"
