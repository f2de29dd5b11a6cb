"""Prepare text corpora for language model training.

``html_text``           visible text extraction from web pages
``warc``                reading and writing WARC web archives
``licenses``            template-based license detection
``quality_rules``       adaptive quality thresholds per language and source
``quality_classifier``  a learned quality score combined with site-level signals
``exact_dedup``         exact deduplication
``near_duplicates``     near-duplicate detection by word n-gram overlap
``mixing``              source mixing by target weights
``packing``             packing tokens into fixed-length sequences
``chat``                chat templating with a loss mask
``queries``             ready-to-run queries for each of the above on a folder of corpus tables

Unless documented otherwise, all operators follow the same conventions: null text is treated as
empty, text is never truncated, rows with null or duplicate ids are still processed, and empty
input produces empty output. Columns that an operator does not reference are never read, so they
may have any name; operators that filter rows return them unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
