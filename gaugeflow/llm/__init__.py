"""Text corpus preparation for language-model training: archiving, cleaning, mixing and packing.

The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
