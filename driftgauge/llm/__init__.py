"""Text corpus preparation for language model training: archive, filter, deduplicate, shard and pack.

Nothing else in the library depends on this subpackage. `queries` applies each operator to a directory
of corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
