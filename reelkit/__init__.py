"""Film-rating analytics, recommendation and review classification on PySpark.

Subpackages: ``sources`` (schemas, readers, typed loads, sinks), ``functions``
(column expressions), ``operators`` (DataFrame-to-DataFrame steps), ``plans``
(queries over a table folder and the batch jobs) and ``streaming``.
"""
