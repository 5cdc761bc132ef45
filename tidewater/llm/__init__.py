"""Corpus preparation for language-model training: sharding, deduplication,
scans, filtering, scoring and tokenisation of large document tables."""

import sys

from tidewater.session import ship_to_workers

ship_to_workers(sys.modules[__name__])
