"""tillroll: retail invoice events on Spark.

Landed invoice lines become order and cancel events, travel through a keyed
topic (or a batch load) into a raw event table, are assembled into order
header and line tables when end-of-invoice markers arrive, and feed customer
and product dimensions and daily marts.  Every step is a DataFrame
transformation built from Spark built-ins; I/O stays at the edges.
"""

__version__ = "0.1.0"
