"""Call-centre topic taxonomy on Spark.

Turns tables of masked customer-service transcripts into a compact
three-level topic taxonomy with descriptions and counts: select calls, extract
topics with a language model (or replay a log of its replies), count and
filter them, group and name near-duplicates, cap the list, and publish it.
"""

__version__ = "0.1.0"
