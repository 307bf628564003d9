"""Operators that turn a web crawl into training data for language models.

Operators read the ``doc_id`` and ``text`` columns. Other columns, regardless of name, are ignored
by reporting operators and preserved by filtering operators. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
