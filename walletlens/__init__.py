"""Share-of-wallet analytics for corporate banking on Apache Spark.

A client's *wallet* is its banking activity across all banks, the *share* is the portion this bank handles, and the
*gap* is the remaining opportunity. The package estimates all three, both top-down from published financials and with
models trained on the bank's own ledgers.
"""
