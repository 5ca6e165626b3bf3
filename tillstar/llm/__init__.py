"""Text preprocessing for language model training.

Filtering: ``toxicity``, ``quality_rules`` and ``pii``. Near-duplicate detection: ``simhash`` and
``embedding_dedup``. Tokenization: ``bpe``, ``token_counts`` and ``chat``. Dataset layout:
``mixing`` and ``sharding``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
