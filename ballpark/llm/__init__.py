"""Text preprocessing for language model training: cleaning, deduplication, tokenization and packing."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy, PyArrow and tokenizers installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
