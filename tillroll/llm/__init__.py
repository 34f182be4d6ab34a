"""Text preprocessing for language models: filtering, deduplication, redaction, mixing and packing.

The operators process full tables and untruncated texts. Each selects only the specified input
columns, so other columns never collide with its intermediate ones. The rest of the library does
not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
