"""loanlens: loan-portfolio analytics on Spark.

Turns raw loan exports into a validated star schema (borrowers, loans, calendar,
installments), rebuilds payment ledgers from loan-level summaries, reports
default rates, delinquency, portfolio at risk, exposure, loss, recovery and
vintage cohorts, and trains and applies a default-probability model. Every step
is a DataFrame transformation, so the work is planned by Catalyst and spread
over the cluster.
"""

__version__ = "0.1.0"
