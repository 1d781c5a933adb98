"""shiftwise: Spark-native monthly shift planning and roster analytics.

A *plan* is one calendar month for one pool of stores that share workers. Every
operator in this package is a DataFrame transformation keyed on ``plan_id``, so a
single Spark job handles any number of plans at once.

Subpackages:

* ``functions`` -- column expressions shared by the operators (day codes, leave
  text parsing, hour labels, month arithmetic).
* ``sources`` -- typed readers for the input tables, CSV and JSON readers and
  writers.
* ``operators`` -- the planning operators: calendars, demand, capacity, workforce
  selection, shift assignment, audits, reports and calendar views.
* ``plans`` -- jobs that chain operators and store their results.
* ``streaming`` -- Structured Streaming jobs over the published roster feed.
"""

__version__ = "0.1.0"
