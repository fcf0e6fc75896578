"""Operators that prepare text corpora and embeddings for language-model training."""

import sys

from tallyspark.session import ship_by_value

# Executors need the installed libraries only, not this package.
ship_by_value(sys.modules[__name__])
