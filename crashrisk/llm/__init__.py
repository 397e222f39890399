"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general interface: fingerprints,
near-duplicate and repeated-passage removal, token counts, packing, source
mixing, language identification, web-archive assembly, secret scans and quality
rules. Nothing else in the library depends on this subpackage.
"""
