"""Sources: declared table schemas, upload classification and staging, and the files themselves.

Functions that run inside tasks are sent to the executors by value, so executors need only
the third-party packages, not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
