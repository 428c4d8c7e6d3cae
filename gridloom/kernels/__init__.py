"""NumPy kernels that run inside Spark tasks on batches of tiles that Spark has partitioned and shuffled.

Kernels are used only where iterating within a tile avoids many shuffles. They are pickled by value with the task, so
executors need NumPy and Arrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
