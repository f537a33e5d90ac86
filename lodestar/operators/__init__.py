"""DataFrame -> DataFrame building blocks: ``text``, ``relational``,
``graph``, ``reach`` (iterative reachability), ``bayes`` and ``udf``."""
