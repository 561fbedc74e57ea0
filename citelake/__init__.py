"""An analysis-ready mirror of biomedical citations, built with Spark.

The main entry point is :func:`citelake.plans.mirror.refresh_mirror`, which runs the full pipeline.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
