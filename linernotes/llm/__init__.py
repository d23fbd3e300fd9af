"""Prepare text corpora for language-model training: filter, deduplicate, mix, pack and store.

Each operator selects only its documented input columns, so extra columns cannot cause name
collisions. Rows with a null id cannot be referenced in the output and are dropped unless the
operator documents otherwise. Empty input produces an empty result with the usual schema.
"""
