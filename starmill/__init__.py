"""A product-review warehouse on Apache Spark.

Review files are fingerprinted, recorded in a ledger and loaded once. The data is then staged,
modelled as a star schema with two business marts, and validated. Every run is logged.
``starmill.plans`` defines the jobs; the other packages provide the DataFrame functions they use.
"""

__version__ = "0.1.0"
