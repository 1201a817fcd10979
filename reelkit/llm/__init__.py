"""Operators that prepare text for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables.  Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Python workers need not have this package installed: functions sent to them
# carry their own code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
