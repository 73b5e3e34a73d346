"""cardwatch: card-fraud scoring, triage and monitoring on Spark.

Turns a labelled card-transaction feed and logged model scores into a
prioritised, explained investigator queue plus evaluation and monitoring
tables, as DataFrame jobs that scale out with the data.
"""

__version__ = "0.1.0"
