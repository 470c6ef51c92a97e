"""Session risk analytics on Spark.

Finds risky sign-up sessions: rolls raw feeds up to session-days, encodes
categories by their observed fraud rates, learns a supervised contrastive
embedding, clusters known-risky sessions, calibrates which clusters are pure
enough to act on, and lists the customers behind newly flagged sessions.
"""

__version__ = "0.1.0"
