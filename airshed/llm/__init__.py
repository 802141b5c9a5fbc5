"""Operators that turn a web crawl into training text for language models.

| Module | What it does |
|---|---|
| `warc`, `derivatives` | Read and write web archives, and derive metadata and plain-text records from responses |
| `urls` | Allow or block URLs using rules and a trained model |
| `style_tree` | Extract each page's main text by comparing the pages of a site |
| `language` | Train a language identification model on labelled documents and apply it |
| `quality` | Reject short, repetitive and incompressible documents |
| `licenses` | Detect licence notices |
| `near_duplicates` | Cluster exact and near duplicates |
| `repeats` | Remove passages that occurred earlier in the corpus |
| `decontamination` | Detect exact and fuzzy matches of benchmark items |
| `mixing` | Sample each source to a word budget determined by its weight |

Documents are rows with an integer `doc_id` and a `text` column. Columns added by an operator replace input columns
of the same name; all other columns pass through. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
