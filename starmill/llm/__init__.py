"""Text corpus preparation for language model training.

The operators archive, filter, deduplicate, decontaminate, tokenize and shard documents, and
``starmill.llm.jobs`` applies each to a folder of tables. The rest of the library does not depend
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
