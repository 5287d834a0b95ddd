"""moneyweave: enrichment of wallet money events on Spark.

Decodes and validates the wallet, user and session message logs, drops repeated
deliveries, attaches each payment or transaction's session country and the user's
profile as it stood at that moment, and flags each user's first money event of a
kind. The same operators run over whole histories (batch), over successive
arrival slices (incremental runs) and over live streams (Structured Streaming).
"""

__version__ = "0.1.0"
