"""Text corpus preparation for language model training.

Nothing else in the library depends on this package. Its few Python task functions are pickled by
value, so executors need the third-party dependencies but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
