"""starmart: a Spark pipeline that turns a raw creature catalogue into a
validated star schema and analyses it.

Layers: ``sources`` read staged records and CSV deliveries, ``operators``
type, validate, model and report, ``plans`` run whole jobs that publish
tables, and ``streaming`` keeps reports current as records arrive.
"""

__all__ = ["schema"]
