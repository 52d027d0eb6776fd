"""Preparing text collections for language-model training.

Each module holds one operator over a DataFrame of documents (or of conversations or vectors):
scoring quality and toxicity, finding near copies and benchmark leaks, replacing personal data,
mixing sources, cutting shards, encoding token ids, formatting chats and searching vectors.
`jobs` binds them to the tables of a data folder. Nothing outside this package imports it.
"""

import sys


def _ship_task_code_by_value() -> None:
    """Executors then run the vectorised steps without having this package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_task_code_by_value()
