"""DataFrame operators: reshaping, roll-up, panels, rankings, fences, clustering, searches in series and neighbours."""

import sys

from pyspark import cloudpickle

# Tasks get the functions of this package with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
