"""Text categorisation on Spark: dictionaries, TF-IDF vectors and k-nearest-neighbour voting."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the NumPy helpers used inside tasks are serialised with those tasks and
# the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
