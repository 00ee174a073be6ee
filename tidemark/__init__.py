"""tidemark: daily market bars and financial news as Spark DataFrame jobs.

Every operator is a ``DataFrame -> DataFrame`` function keyed by ``ticker``,
so one job covers any number of series. ``tidemark.plans`` wires the
operators into the end-to-end jobs a data team runs; ``tidemark.streaming``
keeps the stored tables current from landed files.
"""

__version__ = "0.1.0"
